"""Where the rows of a corpus go: source mix, shards, sequences and the token store."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.mixing import mix_sources, source_targets, take_mix
from tillroll.llm.packing import best_two_fit, pack_pieces, token_pieces
from tillroll.llm.sharding import shard_documents
from tillroll.llm.token_store import KeyIndex, read_token_store, write_token_store
from tillroll.llm.tokens import PayloadEncoder, split_units, tokenizer_file

from tests.llm.conftest import prose


def test_targets_share_the_excess_of_limited_sources(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 90)], "source string, size long")
    # Of 200 words "a" would get 125 but stops at 30; the other 170 go 2 to 1.
    assert source_targets(sizes) == [("a", 10, 30.0), ("b", 100, pytest.approx(340 / 3)), (None, 90, pytest.approx(170 / 3))]


def test_mix_meets_every_target_within_one_document(odd_docs):
    first = mix_sources(odd_docs, block_rows=7).collect()
    assert sorted(map(str, first)) == sorted(map(str, mix_sources(odd_docs.repartition(5), block_rows=7).collect()))
    got, largest, target = defaultdict(int), defaultdict(int), {}
    for r in first:
        got[r["source"]] += r["size"] * r["rows"] * r["copies"]
        largest[r["source"]] = max(largest[r["source"]], r["size"] * r["rows"])
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    assert all(abs(got[s] - target[s]) <= largest[s] for s in target)


def test_taken_documents_keep_their_columns(odd_docs, no_docs):
    copies = mix_sources(odd_docs)
    taken = take_mix(odd_docs, copies)
    assert taken.columns == odd_docs.columns
    assert taken.count() == copies.agg(F.sum(F.col("rows") * F.col("copies"))).first()[0]
    assert mix_sources(no_docs).count() == 0


def test_shards_have_near_equal_bytes_and_gapless_slots(spark, no_docs):
    # A third of the rows are copies of one text.
    rows = [(i, "copy " * 20 if i % 3 == 0 else prose(i, 5 + i % 30)) for i in range(3000)] + [(None, None)]
    out = shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=8, run_rows=50).toPandas()
    assert len(out) == 3001
    size = out.groupby("shard")["size"].sum()
    assert len(size) == 8 and size.max() < 1.07 * size.min()
    for _, own in out.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))
    assert out[out["doc_id"].isna()]["size"].tolist() == [16]
    assert shard_documents(no_docs).count() == 0


def test_best_two_fit_replaces_the_shortest_piece():
    # 6 and 1 are laid first; 1 gives way to 2 and 2, which fill the sequence.
    sequence, offset = best_two_fit(np.array([6, 4, 5, 5]), 10)
    assert sequence.max() == 1 and sorted(offset) == [0, 0, 5, 6]
    lengths = np.random.default_rng(1).integers(1, 101, 5000)
    sequence, offset = best_two_fit(lengths, 100)
    assert np.bincount(sequence, lengths).max() <= 100
    assert (sequence.max() + 1) * 100 <= 1.005 * lengths.sum()
    order = np.lexsort((offset, sequence))
    ends = (offset + lengths)[order]
    same = sequence[order][1:] == sequence[order][:-1]
    assert (offset[order][1:][same] == ends[:-1][same]).all()


def test_pieces_hold_every_token(odd_docs, no_docs):
    path = tokenizer_file("word_bpe_49k.json")
    packed = pack_pieces(token_pieces(odd_docs, path, 64), 64, block_pieces=50).toPandas()
    whole = Tokenizer.from_file(path)
    text = {r["doc_id"]: r["text"] for r in odd_docs.filter("doc_id < 103").collect()}
    for doc, own in packed[packed["doc_id"] < 103].groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.sort_values("piece")["ids"]), "<u4").tolist()
        assert ids == [*whole.encode(text[doc] or "", add_special_tokens=False).ids, 0]
    assert packed.groupby("sequence_id")["length"].sum().max() <= 64
    assert pack_pieces(token_pieces(no_docs, path)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_remembered_words_give_the_tokenizers_ids(name):
    texts = ["a   b\n\n c\x1c\x1c d. 'tis 's. don't x² é\n.", "'s  's　 x  \t", "", " .́ a.́", "ΣΑΣ <|endoftext|>b", None]
    texts += ["one, one. one?! ONE... x², e\u0301, a<|endoftext|>, it's, ... .a. one\n,", "one one, ΣΑΣ."]
    path = tokenizer_file(name)
    for most in (1, 1000):
        got = PayloadEncoder(path, most).encode(texts)
        assert [np.frombuffer(x, "<u4").tolist() for x in got] == [[*Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids, 0] for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_are_encoded_many_at_a_time(name):
    whole = Tokenizer.from_file(tokenizer_file(name))
    encoder, given = PayloadEncoder(tokenizer_file(name)), []

    class Counting:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    encoder._tokenizer = Counting()
    # Made-up words of letters alone, some at the start of a line.
    words = ["".join(chr(97 + int(d)) for d in str(i * 7919)) for i in range(1, 2001)]
    text = "".join(("\n" if i % 9 == 0 else " ") + w for i, w in enumerate(words))
    (payload,) = encoder.encode([text])
    assert np.frombuffer(payload, "<u4").tolist() == [*whole.encode(text, add_special_tokens=False).ids, 0]
    assert len(given) < len(words) / 20


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_odd_white_space_and_letters_keep_the_tokenizers_ids(name):
    # Made-up texts: long runs and rare kinds of white space, a null character, and letters that become a letter and a mark.
    texts = ["a  b", "a   b\n\n\nc \n d\n e ", " a\r\nb\t c\u00a0 d\u3000\n", "a\0 b \0c", "one \u0130stanbul two \u0958\u0915 three", "\n", " ", " a", "one two\n one\ntwo  "]
    texts += ["\uac00 \u1100\u1161 \u1161x", "one. two. one.. \n.", "\u0130a \u0130b\n\u0130c one"]
    assert all("".join(split_units(t)) == t for t in texts)
    whole, encoder = Tokenizer.from_file(tokenizer_file(name)), PayloadEncoder(tokenizer_file(name))
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [[*whole.encode(t, add_special_tokens=False).ids, 0] for t in texts]


def test_key_index_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(3).integers(-(2**60), 2**60, 5000))
    assert sorted(KeyIndex.build(keys).slots(keys)) == list(range(len(keys)))
    assert KeyIndex.build(keys[:0]).slots(keys[:2]).tolist() == [-1, -1]


def test_token_store_round_trip(spark, odd_docs, no_docs, tmp_path):
    path = tokenizer_file("byte_bpe_50k.json")
    write_token_store(odd_docs, path, f"{tmp_path}/store", shard_ids=500)
    out = read_token_store(spark, f"{tmp_path}/store").orderBy("start").toPandas()
    assert out["doc_id"].tolist()[1:] == sorted(r["doc_id"] for r in odd_docs.filter("doc_id is not null").collect())
    assert out["start"].tolist() == [0, *out["n_tokens"].cumsum()[:-1]]
    assert [zlib.crc32(x) for x in out["ids"]] == out["ids_crc32"].tolist()
    whole = Tokenizer.from_file(path)
    found = read_token_store(spark, f"{tmp_path}/store", [105, 7, 999]).collect()
    assert sorted(r["doc_id"] for r in found) == [7, 105, 105, 105]
    ids = next(r["ids"] for r in found if r["doc_id"] == 7)
    assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(prose(7, 67), add_special_tokens=False).ids, 0]
    write_token_store(no_docs, path, f"{tmp_path}/none")
    assert read_token_store(spark, f"{tmp_path}/none").count() == 0


def test_token_store_keeps_the_ids_of_odd_texts(spark, tmp_path):
    # Made-up texts with long runs and rare kinds of white space, and letters that few words have.
    texts = ["one two\n\n three  four", "\u0130stanbul one\r\ntwo\u00a0three", "a\0b two", " one", None]
    path = tokenizer_file("byte_bpe_50k.json")
    write_token_store(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, f"{tmp_path}/store")
    found = {r["doc_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in read_token_store(spark, f"{tmp_path}/store").collect()}
    whole = Tokenizer.from_file(path)
    assert found == {i: [*whole.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
