import os

from txnlake import cli


def test_cli_runs_a_job_and_fails_a_failed_suite(spark, sf0001, tmp_path):
    out = str(tmp_path / "cashflow")
    assert cli.main(["mart_monthly_cashflow", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
    # The shared payments table holds resent ids, so its unique check fails.
    assert cli.main(["silver_quality_suite", sf0001, str(tmp_path / "report")]) == 1
    assert os.path.isdir(str(tmp_path / "report"))


def test_cli_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "fraud_alerts_all" in listed and len(listed) == len(cli.JOBS)


def test_alerts_are_appended_to_the_same_table(spark, sf0001, tmp_path):
    out = str(tmp_path / "gold")
    counts = []
    for _ in range(2):
        assert cli.main(["fraud_alerts_all", sf0001, out]) == 0
        counts.append(spark.read.parquet(out).count())
    assert counts[1] == 2 * counts[0] > 0


def test_refresh_replaces_its_models(spark, sf0001, tmp_path):
    out = str(tmp_path / "models")
    for _ in range(2):
        cli.main(["daily_refresh", sf0001, out])
        assert spark.read.parquet(f"{out}/stg_transactions").count() == spark.read.parquet(f"{sf0001}/payments.parquet").count()
    assert spark.read.parquet(f"{out}/report").count() >= 18
