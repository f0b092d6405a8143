"""Test that the corpus jobs run from the CLI with options that mirror their keyword arguments."""

import pytest

from flowwarden import cli
from flowwarden.llm.__main__ import JOBS


@pytest.mark.parametrize("job", JOBS)
def test_cli_defaults_match_function_defaults(job):
    assert (
        cli.get_job_kwargs(cli.build_parser(JOBS).parse_args([job, "data"]))
        == JOBS[job].__kwdefaults__
    )


def test_job_writes_result(spark, sample_data, tmp_path):
    cli.main(
        [
            "training_conversations",
            sample_data,
            "--train-on-end",
            "--result",
            f"{tmp_path}/chats",
        ],
        JOBS,
    )
    chats = spark.read.parquet(f"{tmp_path}/chats")
    assert not chats.where("element_at(loss_mask, -1)").isEmpty()
