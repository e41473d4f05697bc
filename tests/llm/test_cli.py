"""Tests for the text operators' command-line interface."""

import pytest

from claimtrail.llm.cli import COMMANDS, main
from tests.llm.samples import Doc, create_docs_df, generate_text
from tests.support import assert_rows_equal


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(capsys, name):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert "data_dir" in capsys.readouterr().out


def test_commands_can_be_chained(spark, tmp_path):
    docs = [
        Doc(1, generate_text(1, 40)),
        Doc(2, generate_text(1, 40)),
        Doc(3, generate_text(3, 20)),
    ]
    create_docs_df(spark, docs).write.parquet(f"{tmp_path}/raw/documents.parquet")
    main(
        [
            "unique_documents",
            f"{tmp_path}/raw",
            "--output",
            f"{tmp_path}/documents.parquet",
        ]
    )
    main(
        [
            "training_sequences",
            str(tmp_path),
            "--capacity",
            "512",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").select("doc_ids"), [((1, 3),)]
    )
