import re

from sheetledger.llm.tables import checkpoint, document_key, deduplicate_by_key
from tests.llm.corpora import documents


def test_deduplicate_by_key_shuffles_rows_once(spark, large_input_plans, capsys):
    docs = documents(
        spark, [(1, "one"), (1, "one"), (1, "other"), (None, None), (2, "two")]
    )
    docs_to_keep = documents(spark, [(1, "one"), (1, "one"), (None, ""), (3, "absent")])
    deduplicated = deduplicate_by_key(
        docs, checkpoint(docs_to_keep.select(document_key()))
    )
    deduplicated.explain("formatted")
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*\b(row|valueWithExtremumOrdering)#",
                capsys.readouterr().out,
            )
        )
        == 1
    )
    assert deduplicated.columns == docs.columns
    assert sorted(deduplicated.select("doc_id", "text").collect(), key=str) == [
        (1, "one"),
        (None, None),
    ]
