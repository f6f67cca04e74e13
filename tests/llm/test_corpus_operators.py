"""Each operator against brute force, an exact round trip or held-out accuracy, on small made-up rows."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import archive, decontaminate, language, mixing, neighbours, passages, secrets, similar, tokens, toxicity
from quarry.llm.components import connected_components
from quarry.llm.words import ngrams, split_words
from tests.llm.conftest import SPACE, lower

DOCS = "doc_id long, text string"


def shingle_sets(rows, n):
    out = []
    for _, text in rows:
        words = re.findall(SPACE, lower(text))
        out.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    return out


def test_similar_groups_match_brute_force(spark, texts):
    docs = spark.createDataFrame(texts, DOCS).withColumn("point", F.lit("a clashing name"))
    got = sorted(map(tuple, similar.similar_groups(docs, 4, 0.85).collect()), key=str)
    sets, ids = shingle_sets(texts, 4), [i for i, _ in texts]
    group = {i: i for i in ids}
    for _ in ids:
        for a, x in zip(ids, sets):
            for b, y in zip(ids, sets):
                if None not in (a, b) and x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    assert got == sorted(((i, len(s), group[i]) for i, s in zip(ids, sets)), key=str)
    assert similar.similar_groups(docs.limit(0)).count() == 0
    assert [r.doc_id for r in similar.keep_one_of_each_group(docs, 4, 0.85).filter("doc_id < 4").collect()] == [1]


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_benchmark_text_is_found_and_removed(spark):
    item = "One two, three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Before {item.upper()} after"), (2, "one two three four five six seven eight nine"),
                                  (3, None), (4, "a Short-Item here"), (5, item)], DOCS)
    items = spark.createDataFrame([(1, item), (2, "short item"), (3, None), (4, "..."), (5, item)], "item_id long, text string")
    for block_bytes in (1 << 20, 40):  # in one pass and in several
        found = {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], r["items"])
                 for r in decontaminate.find_benchmark_text(docs, items, block_bytes=block_bytes).collect()}
        assert found == {1: (13, [(1, 12)], ["1", "5"]), 2: (9, [], []), 3: (0, [], []), 4: (4, [(1, 3)], ["2"]),
                         5: (11, [(0, 11)], ["1", "5"])}
    kept = {r.doc_id: r.text for r in decontaminate.remove_benchmark_text(docs, items).collect()}
    assert kept == {1: "Before  after", 2: "one two three four five six seven eight nine", 3: None, 4: "a  here"}


def test_no_benchmark_text_is_left_after_several_passes(spark):
    docs = spark.createDataFrame([(1, "x one three four two y"), (2, "x three one two four y")], DOCS)
    items = spark.createDataFrame([(1, "one two"), (2, "three four")], "item_id long, text string")
    left = decontaminate.remove_benchmark_text(docs, items, block_bytes=6).collect()
    assert [r.text.split() for r in left] == [["x", "y"]] * 2


def test_languages_are_told_apart(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    found = language.document_languages(spark, os.path.join(data_root, "sf0.01")).join(docs, "doc_id").filter("held_out")
    assert found.filter("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, "12 !"), (3, "")], DOCS)
    model = language.fit_languages(docs.limit(50))
    assert {(r.lang_pred, r.score) for r in language.identify_languages(odd, model).collect()} == {("und", 0.0)}
    nothing = language.fit_languages(docs.limit(0))
    assert language.identify_languages(docs.limit(2), nothing).filter("lang_pred = 'und'").count() == 2


def test_texts_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 !", None), (3, None, None), (4, "żółw", None)],
                                 "doc_id long, text string, lang string")
    kept = language.keep_identified(docs, language.fit_languages(docs))
    assert sorted(map(tuple, kept.collect())) == [(1, "some text", None), (4, "żółw", None)]


def test_toxic_words_are_learned(spark):
    # Made up for the test: harmless words stand for insults.
    rng = np.random.default_rng(1)
    words = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(300)]
    rows = [(i, " ".join(rng.choice(words, 40)) + (" zonkwurst" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.filter("doc_id < 300"))
    held = toxicity.score_toxicity(docs.filter("doc_id >= 300"), model).join(docs, "doc_id")
    assert held.filter("predicted = toxic").count() >= 97
    assert toxicity.score_toxicity(spark.createDataFrame([(1, None), (2, "")], DOCS), model).filter("score < 0.5").count() == 2
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs.limit(0))).count() == 400


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["word"] * (i % 90)), ["a", "b", "c", None][min(3, i % 7)]) for i in range(700)] + [(5, "again", "a"), (800, None, "a")]
    docs = spark.createDataFrame(rows, DOCS + ", source string")
    report = mixing.mix_report(docs).toPandas()
    assert len(report) == len(rows) and (report.taken <= 3 * report["size"]).all()
    totals = report.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (totals.taken - totals.target).abs().max() <= 64 and abs(totals.target.sum() - report["size"].sum()) < 1
    assert report.equals(mixing.mix_report(docs).toPandas().reindex(report.index)) or \
        sorted(map(tuple, report.values)) == sorted(map(tuple, mixing.mix_report(docs.repartition(5)).toPandas().values))
    taken = mixing.mixed_documents(docs).select(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert taken == report.taken.sum()


@pytest.mark.parametrize("n", [1, 2, 3, 7, 64, 1000])
def test_blocks_are_permuted(spark, n):
    columns = [mixing.permuted(F.col("id"), F.lit(n), F.lit(key)) for key in range(3)]
    orders = list(zip(*spark.range(n).orderBy("id").select(*columns).collect()))
    assert all(sorted(order) == list(range(n)) for order in orders)
    if n > 10:
        assert len(set(orders)) == 3
        steps = {(b - a) % n for a, b in zip(orders[0], orders[0][1:])}
        assert len(steps) > n / 3  # neighbours don't stay neighbours


def test_long_texts_and_clashing_names_are_mixed(spark):
    # Made-up texts: a million blanks, and many words.
    rows = [(1, " " * 1_000_000 + "one two" + "\n" * 1_000_000, "a"), (2, "word " * 300_000, "b"), (3, "few words here", "a")]
    docs = spark.createDataFrame(rows, DOCS + ", source string").withColumns({c: F.lit(0) for c in ("before", "copy", "block", "size")})
    assert {r.doc_id: r["size"] for r in mixing.mix_report(docs).collect()} == {1: 2, 2: 300_000, 3: 3}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert set("".join(r.text for r in mixed.filter("doc_id = 2").collect()).split()) == {"word"}


def test_ids_are_packed_and_read_one_by_one():
    ids = np.random.default_rng(2).choice([0, 5, 255, 256, 70_000, 2**24, 2**32 - 1], 3000).astype(np.uint32)
    packed = tokens.PackedIds(tokens.pack_ids(ids))
    assert (packed.all() == ids).all() and [packed[i] for i in range(len(ids))] == ids.tolist()
    assert len(tokens.PackedIds(tokens.pack_ids(ids[:0])).all()) == 0


def test_stored_tokens_equal_the_tokenizers(spark, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = [(i, t) for i, t in texts if i is not None and i != 9] + [(12, "It's <|endoftext|> ét é \x1cx, don't.")]
    at, expected = 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, tokens.encode_documents(spark.createDataFrame(rows, DOCS)).collect())) == expected


def test_words_are_encoded_as_in_their_texts():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        source = f.read()
    tokenizer, encoder, rng = Tokenizer.from_str(source), tokens._Encoder(source), np.random.default_rng(4)
    parts = ["a", "B", "The", "'s", "'RE", ".", ",", "é", "É", "\u0301", "İ", "ß", "1", "22", "<|endoftext|>", "<|EndOfText|>", " ", "\t",
             "\x1c", "\x85", "\xa0", "\u2003", "中", "\u0958", "ª", "_", "\0"]
    texts = ["".join(rng.choice(parts, rng.integers(0, 14))) for _ in range(5000)]  # made up to mix what tokenizers treat apart
    got = [ids for at in range(0, len(texts), 250) for ids in encoder.encode(texts[at:at + 250])]
    assert got == [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_single_ids_are_read_from_a_stored_corpus(spark, tmp_path, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        source = f.read()
    monkeypatch.setattr(tokens, "SEGMENT_IDS", 40)
    rows = [(i % 30, f"text number {i} of the corpus" if i % 7 else None) for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("start", F.lit("a clashing name")).repartition(3)
    tokens.write_token_table(docs, f"{tmp_path}/ids", source, 2)
    encoder = tokens._Encoder(source)
    ids = np.frombuffer(b"".join(encoder.encode([text or ""])[0] + b"\2\0\0\0" for _, text in sorted(rows, key=lambda r: (r[0], r[1] or ""))), "<u4")
    assert [tokens.token_at(spark, f"{tmp_path}/ids", i) for i in (0, 39, 40, 200, len(ids) - 1)] == ids[[0, 39, 40, 200, -1]].tolist()
    assert tokens.token_at(spark, f"{tmp_path}/ids", len(ids)) is None
    found = tokens.stored_documents(spark, f"{tmp_path}/ids").orderBy("start").collect()
    assert [r["doc_id"] for r in found] == sorted(i for i, _ in rows) and sum(r["n_tokens"] for r in found) == len(ids)
    assert tokens.encode_documents(docs.limit(0)).count() == 0


def test_neighbours_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 16)) + rng.standard_normal((10, 16)).repeat(150, axis=0) * 2
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0]), (None, [1.0] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id % 50 = 0")
    hits = 0
    for query, group in found.toPandas().groupby("query_id"):
        away = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        hits += len(set(np.argsort(away)[:10]) & set(group.vec_id))
        assert np.allclose(away[group.vec_id], group.score) and sorted(group["rank"]) == list(range(1, 11))
    assert hits >= 0.9 * 300


def test_shared_passages_are_found(spark):
    words = [f"w{i}" for i in range(3000)]
    passage = words[:60]
    edited = passage[:30] + ["edit"] + passage[31:]
    rows = [(1, words[100:400] + passage + words[400:500]), (2, words[600:700] + passage), (3, edited + words[800:1100]),
            (4, words[1200:1500] + passage[:20]), (5, words[1600:1900]), (6, ["same"] * 5000)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows] + [(7, None), (8, "")], DOCS)
    found = {(r.doc_id, r.other_id): (r.first_word, r.end_word) for r in passages.find_repeated_passages(docs).collect()}
    assert found == {(2, 1): (100, 160), (3, 1): (0, 60)}


@pytest.mark.parametrize("size, line", [(50, 15), (100, 25)])
def test_passage_whose_first_line_also_stands_elsewhere(size, line):
    a = np.arange(1000, 1000 + size, dtype=np.uint64)
    b = np.concatenate((a[:line], np.arange(200, dtype=np.uint64), a))
    for text in (a, np.concatenate((a, a[:line]))):
        found = passages.shared_passages(ngrams(text, 5), ngrams(b, 5), 50)
        assert found == [(0, size, 200 + line, 200 + line + size, 1.0)]


def test_passages_of_texts_that_repeat_lines():
    rng = np.random.default_rng(8)
    line, shared = np.arange(1, 31, dtype=np.uint64), rng.integers(1 << 20, 1 << 60, 70).astype(np.uint64)

    def text():  # made up: one line 300 times, each time followed by words of its own
        parts = [np.concatenate((line, rng.integers(1 << 20, 1 << 60, 15).astype(np.uint64))) for _ in range(300)]
        return ngrams(np.concatenate((*parts[:150], shared, *parts[150:])), passages.SHINGLE)

    found = passages.shared_passages(text(), text(), 50)
    assert (6750, 6850, 6750, 6850, 1.0) in found and len(found) == 1


def test_passage_of_which_earlier_documents_have_pieces(spark):
    rows = []
    for case in range(30):
        own = lambda name: [f"{name}{case}x{i}" for i in range(80)]
        passage = own("p")[:60]
        parts = (passage[:46], passage[15:], passage, passage)
        rows += [(10 * case + i, " ".join(own(f"a{i}") + part + own(f"b{i}"))) for i, part in enumerate(parts)]
    found = passages.find_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert {(r.doc_id, r.other_id, r.first_word, r.end_word) for r in found} == {(10 * c + 3, 10 * c + 2, 80, 140) for c in range(30)}


def test_archive_records_lead_back_to_their_response(spark):
    page = b"<html><head><title>A &amp; B</title></head><body><p>One<br>two<script>no()</script> <a href='/x'>x</a></body></html>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-A: 1\r\nX-A: 2\r\n\r\n" + page
    rows = [("<urn:1>", "http://a", "2026-01-01", bytearray(block)), (None, None, None, None)]
    made = archive.build_derivatives(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary")).collect()
    about, text = [r for r in made if r.refers_to == "<urn:1>"]
    assert text.content == "One\ntwo x" and about.source_headers["x-a"] == "1, 2" and len(made) == 4
    for record in (about, text):
        head, _, body = bytes(record.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        body = body[:int(fields["Content-Length"])]
        assert body.decode() == record.content and fields["WARC-Refers-To"] == "<urn:1>"
        assert fields["WARC-Block-Digest"] == archive.digest(body) and record.source_digest == archive.digest(page)


@pytest.mark.parametrize("page", ["<head><title>T</title><meta charset=utf-8><body><p>One</p>two", "<head><title>T</title><p>One</p>two",
                                  "<p>One<svg class='a>b' /></p>two", "<head><style>x</style></head><p>One<svg><text>no</text></svg><p>two"])
def test_text_after_unclosed_head_and_empty_svg(page):
    assert archive.plain_text(page) == "One\ntwo"


def test_secret_filter_learns_from_surroundings(spark):
    # Made-up keys: the same kind of value is a secret after "token" and none after "commit".
    value = F.substring(F.sha1(F.col("id").cast("string")), 1, 40)
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("path"), F.concat(
        F.lit("some text "), F.when(F.col("id") % 2 == 0, 'token = "').otherwise("commit "), value, F.lit('" more')).alias("text"))
    known = secrets.find_candidates(docs.filter("doc_id < 150")).withColumn("is_secret", (F.col("doc_id") % 2 == 0).cast("int"))
    found = secrets.scan_secrets(docs.filter("doc_id >= 150"), secrets.fit_filter(known))
    assert found.count() == 50 and found.filter(F.col("is_secret") == (F.col("doc_id") % 2 == 0)).count() == 50
    assert secrets.fit_filter(known.limit(0)) is None and secrets.scan_secrets(docs, None).filter("is_secret").count() == 200


def test_short_and_digit_free_secrets_are_candidates(spark):
    # Made-up credentials.
    text = """password = "hunter" api_key: 'ABCDEFGHIJKLMNOP', pwd=s3cret!; token "xyzzy" plain words http 0123456789abcdef"""
    docs = spark.createDataFrame([(1, None, text), (2, None, "nothing here"), (3, None, None)], "doc_id long, path string, text string")
    found = {r.candidate: r.before for r in secrets.find_candidates(docs).collect()}
    assert found == {"hunter": 'password = "', "ABCDEFGHIJKLMNOP": "\"hunter\" api_key: '", "s3cret!": "api_key: 'abcdefghijklmnop', pwd=",
                     "xyzzy": 'pwd=s3cret!; token "', "0123456789abcdef": "words http "}


@pytest.mark.parametrize("text", ["", "a", "  A b\tc ", "é A b"])
def test_words_of_a_text(text):
    words = split_words(pa.array([None, text, text]))
    expected = re.findall(SPACE, lower(text))
    assert [words.phrase(i, i + 1).decode() for i in range(words.first[1], words.first[2])] == expected
