"""DataFrame -> DataFrame operators. None of them triggers a Spark job unless
its docstring says so; chain them with ``DataFrame.transform``."""
