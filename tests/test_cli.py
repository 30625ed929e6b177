import pytest

from tallyloom import cli
from tallyloom.plans import settlement
from tests.support import text_lines, tuples


def test_job_accepts_dates_and_options_from_command_line(
    spark, medium_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "payee_split",
            medium_dir,
            "2019-02-03",
            "--ratios",
            '{"only": 1}',
            "--save",
            f"{tmp_path}/result",
        ]
    )
    expected = settlement.payee_split(
        spark, medium_dir, "2019-02-03", "2019-02-03", ratios={"only": 1}
    )
    assert tuples(spark.read.parquet(f"{tmp_path}/result")) == tuples(expected) != []


def test_saves_result_as_csv(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "top_email_domains",
            small_dir,
            "--k",
            "2",
            "--save",
            f"{tmp_path}/result",
            "--csv",
        ]
    )
    header, *rows = text_lines(tmp_path / "result")
    assert (header, len(rows)) == ("place,email_domain,shopper_count", 2)


@pytest.mark.parametrize("arguments", [["--help"], ["group_mean_interval", "--help"]])
def test_help_describes_jobs(capsys, arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert "with a 95% interval" in " ".join(capsys.readouterr().out.split())
