import pytest
from pyspark.errors import AnalysisException

from chartlake.llm.__main__ import main
from tests.llm.corpora import documents
from tests.support import collect_sorted_tuples


def test_job_writes_output_and_fails_if_path_exists(spark, tmp_path):
    # The token is a dummy value.
    documents(spark, ["clean", "token=madeup123"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    argv = ["secret_findings", str(tmp_path), f"{tmp_path}/found"]
    main(argv)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(argv)
    assert collect_sorted_tuples(
        spark.read.parquet(argv[-1]).select("doc_id", "spans")
    ) == [(0, ""), (1, "assign:0:15")]
