import re

from taktline.llm.__main__ import main
from tests.helpers import rows_of
from tests.llm.corpora import documents


def test_runs_query_by_name_and_saves_result(spark, tmp_path):
    texts = [(1, "one two three"), (2, "One  two\nthree"), (3, "quite another text")]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    main(["simhash_groups", str(tmp_path), "--save", str(tmp_path / "groups")])
    groups = spark.read.parquet(str(tmp_path / "groups"))
    assert rows_of(groups.select("doc_id", "component_id")) == [(1, 1), (2, 1), (3, 3)]
    assert all(
        re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in groups.collect()
    )
