import pytest
from pyspark.errors import AnalysisException

from fleetlens.llm.__main__ import main
from tests.helpers import collect_sorted
from tests.llm.corpus import write_corpus


def test_command_writes_output_and_refuses_to_overwrite(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, pages=[(1, None, "<nav>Menu</nav><p>Hi there.")]
    )
    output_dir = str(tmp_path / "texts")
    main(["extract", corpus_dir, output_dir])
    with pytest.raises(AnalysisException, match="already exists"):
        main(["extract", corpus_dir, output_dir])
    assert collect_sorted(spark.read.parquet(output_dir)) == [(1, None, "Hi there.", 9)]
