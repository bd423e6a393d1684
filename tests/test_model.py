import pytest


def test_input_state_reads_no_lines(spark, scratch):
    """The state of the lines follows from their files; this one, made up for the test, holds no table."""
    from tillroll.plans.training import _input_state
    with open(f"{scratch}/invoice_lines.parquet", "w") as f:
        f.write("no table")
    before = _input_state(spark, scratch)
    assert _input_state(spark, scratch) == before
    with open(f"{scratch}/invoice_lines.parquet", "a") as f:
        f.write(", but longer")
    assert _input_state(spark, scratch) != before
