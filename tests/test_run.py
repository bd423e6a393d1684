import inspect

from tillroll.run import jobs, main


def test_job_list_holds_data_jobs_only():
    found = jobs()
    for name in ("build_order_features", "data_quality_report", "train_return_classifier",
                 "roc_curve", "monetary_segments", "ingest_invoice_feed"):
        assert name in found
    assert "fitted_return_model" not in found  # returns a model, not a table
    for fn in found.values():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "data_dir"]


def test_list_prints_every_job(capsys):
    assert main(["--list"]) == 0
    printed = capsys.readouterr().out.splitlines()
    assert len(printed) == len(jobs())
