"""Test the command-line interface for the corpus queries."""

import pytest

from linkloom.llm.__main__ import main
from tests.llm.support import read_table_rows


def test_writes_result_and_refuses_to_overwrite(spark, sample, tmp_path):
    args = ["token_counts", sample.folder, f"{tmp_path}/out"]
    main(args)

    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert output_df.count() == len(read_table_rows(sample, "documents", "doc_id"))
    with pytest.raises(FileExistsError):
        main(args)
