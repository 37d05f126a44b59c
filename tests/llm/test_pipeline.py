"""All stages from raw documents to training sequences on a small made-up table."""

from array import array

from tokenizers import Tokenizer

import corpus_pipeline
from tillroll.llm.tokens import tokenizer_file

from tests.llm.conftest import prose


def test_sequences_decode_to_the_kept_documents(spark, tmp_path):
    rows = [(i, prose(i, 80 + i % 40), "en", f"src{i % 3}", 1) for i in range(120)]
    rows += [(500, prose(3, 83), "en", "src0", 1), (501, "too short", "en", "src0", 1), (502, None, None, None, None)]
    rows += [(503, prose(77, 90) + " write to made.up@example.test today", "en", "src1", 1)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).orderBy("sequence_id", "offset").collect()
    kept = {r["doc_id"] for r in pieces}
    assert not kept & {500, 501, 502} and len(kept) > 60

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    end, sequences = {}, {}
    for r in pieces:
        ids = array("I", r["ids"])
        assert len(ids) == r["length"] and r["offset"] == end.get(r["sequence_id"], 0)
        end[r["sequence_id"]] = r["offset"] + r["length"]
        sequences.setdefault(r["sequence_id"], array("I")).extend(ids)
    assert max(map(len, sequences.values())) <= 2048
    first = pieces[0]
    text = tokenizer.decode(list(sequences[first["sequence_id"]][: first["length"] - 1]))
    assert text.replace("</w>", "").replace(" ", "") == dict((r[0], r[1]) for r in rows)[first["doc_id"]].replace(" ", "")
    assert not any("example" in tokenizer.decode(list(s)) for s in sequences.values())
