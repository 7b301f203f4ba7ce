import re
from pathlib import Path

from tamiz import cli
from tamiz.plans.catalog import JOBS


def test_lists_every_job_with_description(capsys):
    assert cli.main(["jobs"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_every_job_is_documented():
    job_docs = Path(__file__).parents[1].joinpath("docs", "jobs.md").read_text("utf-8")
    assert re.findall(r"^### (\w+)$", job_docs, re.MULTILINE) == list(JOBS)


def test_csv_to_parquet_end_to_end(spark, tmp_path, out):
    csv_path = tmp_path / "reviews.csv"
    data_dir = str(tmp_path / "data")
    csv_path.write_text(
        "text,label,split\nLa caja llegó con retraso,1,train\n", "utf-8"
    )
    assert (
        cli.main(
            [
                "load",
                "reviews_raw",
                str(csv_path),
                "--data",
                data_dir,
                "--set",
                "lowest_label=1",
            ]
        )
        == 0
    )
    assert cli.main(["load", "stop_words", "--data", data_dir]) == 0
    assert cli.main(["load", "sample_sizes", "--data", data_dir]) == 0
    assert cli.main(["run", "leakage_gate", "--data", data_dir]) == 0
    assert cli.main(["run", "topic_text", "--data", data_dir, "--save", out]) == 0
    assert spark.read.parquet(out).first().text_lda == "caja llegó retraso"
    assert JOBS["class_distribution"](spark, data_dir).first().shortfall == 2999


def test_exit_code_distinguishes_failed_check_from_invalid_input(
    spark, awkward_dir, out, capsys
):
    assert (
        cli.main(["run", "leakage_gate", "--data", awkward_dir])
        == cli.EXIT_CHECK_FAILED
    )
    assert (
        cli.main(["run", "clean_text", "--data", awkward_dir, "--set", "k=3"])
        == cli.EXIT_INVALID_INPUT
    )
    assert cli.main(["analyse", "--artifacts", out, "Mal"]) == cli.EXIT_INVALID_INPUT
    assert "nothing has been published" in capsys.readouterr().err
    assert cli.main(["run", "clean_text", "--data", out]) == cli.EXIT_INVALID_INPUT
    assert "has no table reviews_raw" in capsys.readouterr().err
