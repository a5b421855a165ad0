"""Operators on document text against plain Python versions of the same definitions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from voltline.llm import components, decontaminate, near_duplicates, pieces, preferences, pseudonyms, repeated_bytes, search, token_files, toxicity

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id bigint, text string, `row` string, features string"


def corpus(seed: int = 3) -> list[tuple[int, str | None]]:
    """Random word texts with exact copies, edited copies, shared passages, odd texts and one long one."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)] + ["Élan", "naïve", "日本", "a.b", "x\ty"]
    make = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts: list[str | None] = [make(rng.randint(1, 120)) for _ in range(60)]
    texts += [None, "", " ", "one", "One", "\n\n", "ab" * 400, make(9000)]
    texts += texts[:8]
    for base in texts[8:14]:
        edited = (base + " " + make(60)).split(" ")
        for _ in range(6):
            copy = list(edited)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    passage = make(40)
    texts += [make(15) + passage + make(9) for _ in range(5)]
    rng.shuffle(texts)
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_benchmark_hits_match_a_word_scan(spark, block_bytes):
    docs = corpus()
    long = max((t for _, t in docs if t), key=len).split()
    items = [(1, " ".join(long[100:130])), (2, " ".join(long[110:125]).upper()), (10, "w1 w2"), (3, None), (4, ""), (None, docs[0][1] or "w7 w8 w9")]
    windows: dict[tuple[str, ...], set[str]] = {}
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for item, text in items:
        words = split.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).update([] if item is None else [str(item)])
    expected = {}
    for doc, text in docs:
        words, hit, found = split.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found |= windows[tuple(words[k : k + size])]
        expected[doc] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    hits = decontaminate.benchmark_hits(spark, frame(spark, docs), spark.createDataFrame(items, "item_id int, text string"), block_bytes=block_bytes)
    assert {r[0]: tuple(r)[1:] for r in decontaminate.contamination_report(hits).collect()} == expected
    kept = decontaminate.drop_contaminated(spark, frame(spark, docs), spark.createDataFrame(items, "item_id int, text string"))
    assert {r["doc_id"] for r in kept.collect()} == {d for d, e in expected.items() if not e[-1]}
    assert kept.columns == ["doc_id", "text", "row", "features"]


def links_by_brute_force(docs):
    sets, group = {}, {}
    for doc, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()
        group[doc] = doc
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


@pytest.mark.parametrize("chunk", [4, near_duplicates.CHUNK_ROWS])
def test_near_duplicate_groups_match_all_pairs(spark, monkeypatch, chunk):
    monkeypatch.setattr(near_duplicates, "CHUNK_ROWS", chunk)
    docs = corpus()
    found = near_duplicates.near_duplicate_groups(spark, frame(spark, docs))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == links_by_brute_force(docs)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(500, 499), (7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "src bigint, dst bigint"))
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {499: 499, 500: 499}
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())


@pytest.mark.parametrize("entries", [200, repeated_bytes.BUCKET_ENTRIES])
def test_repeated_bytes_match_a_left_to_right_scan(spark, monkeypatch, entries):
    monkeypatch.setattr(repeated_bytes, "BUCKET_ENTRIES", entries)
    monkeypatch.setattr(repeated_bytes, "BLOCK_BYTES", 3000)
    docs, seen, expected = corpus(), set(), {}
    for doc, text in docs:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        spans = [(m.start(), m.end()) for m in re.finditer(b"\1+", bytes(gone))]
        expected[doc] = (len(data), spans, hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest())
    assert any(e[1] for e in expected.values())
    found = repeated_bytes.remove_repeated_bytes(spark, frame(spark, docs)).collect()
    assert {r["doc_id"]: (r["n_bytes"], [(s["first"], s["end"]) for s in r["spans"]], r["kept_sha256"]) for r in found} == expected


def test_pseudonyms_keep_formats_and_links(spark):
    # None of these values belongs to anyone.
    values = ["4111 1111 1111 1111", "4111-1111-1111-1112", "98079157627", "ann.b7@mail.example.com", "+1 (017) 555-7713", "10.0.255.7",
              "1984-02-29", "2021-02-30", "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"]
    rows = [(i, f"É {v}, and {v}!") for i, v in enumerate(values)] + [(90, None), (91, ""), (92, "x" * 200_000 + "@")]
    out = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(frame(spark, rows), "key").collect()}
    assert out[90] is None and out[91] == "" and out[92] == rows[-1][1]
    for i, value in enumerate(values):
        first, second = re.fullmatch(r"É (.*), and (.*)!", out[i]).groups()
        assert first == second
        shape = lambda text: re.sub(r"[a-f0-9]" if len(text) == 40 else r"[0-9]", "9", re.sub(r"[A-Za-z]", "a", text) if len(text) != 40 else text)
        if "@" not in value and "." not in value:
            assert shape(first) == shape(value)
        assert (first == value) == (value in ("98079157627", "2021-02-30", "4111-1111-1111-1112"))
    luhn = lambda v: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(re.sub(r"\D", "", v)))) % 10
    assert luhn(out[0][2:21]) == 0
    dt.date.fromisoformat(out[6][2:12])
    assert all(int(o) < 256 for o in out[5][2:].split(",")[0].split("."))


def test_permutation_is_one_to_one(spark):
    cells = spark.range(1000).select(F.array(*[(F.col("id") / 10**k % 10).cast("int") for k in (2, 1, 0)]).alias("v"))
    moved = cells.select(pseudonyms.permute(F.col("v"), F.array(*[F.lit(10)] * 3), F.lit("key")).alias("p"))
    assert moved.distinct().count() == 1000 and moved.where("exists(p, d -> d < 0 or d > 9)").count() == 0


def test_pieces_decode_to_the_exact_text_and_match_the_library(spark):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary = pieces.load_vocabulary(path)
    texts = [t for _, t in corpus()] + ["  two  spaces ", "▁ marker ÿ", "🎉🎉", " ", "a\r\nb"]
    rows = list(enumerate(texts))
    encoded = pieces.encode_texts(spark, frame(spark, rows), vocabulary)
    found = {r["doc_id"]: r for r in pieces.decode_tokens(spark, encoded.select("row.doc_id", "token_ids", "lossless"), vocabulary).collect()}
    assert all(found[i]["decoded"] == (t or "") and found[i]["lossless"] for i, t in rows)
    with open(path, "rb") as file:
        model = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    model.trainer_spec.model_type = 1
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = float(score)
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    total = lambda ids: float(np.sum(vocabulary.scores[ids]))
    for i, text in rows:
        if text and "▁" not in text:
            assert total(found[i]["token_ids"]) == pytest.approx(total(library.encode(text)), rel=1e-5)


@pytest.mark.parametrize("shard_words, terms_per_pass", [(search.SHARD_WORDS, search.TERMS_PER_PASS), (500, 300)])
def test_search_equals_scoring_every_document(spark, monkeypatch, shard_words, terms_per_pass):
    monkeypatch.setattr(search, "SHARD_WORDS", shard_words)
    docs = [(i, t) for i, t in corpus()] + [(5000, "w1 w2 onlyhere"), (5001, "w3")]
    frame_ = frame(spark, docs)
    asked = frame_.where("doc_id % 4 = 0").select(F.col("doc_id").alias("query_id"), "text")
    asked = asked.unionAll(spark.createDataFrame([(-1, "onlyhere"), (-2, "nowhere")], "query_id bigint, text string"))
    found = search.bm25_search(spark, frame_, asked, k=5, terms_per_pass=terms_per_pass)
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(LOWER)) for i, t in docs}
    df = {w: sum(w in set(x) for x in words.values()) for x in words.values() for w in x}
    average = sum(map(len, words.values())) / len(docs)
    idf = {w: np.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) for w, n in df.items()}
    got: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["doc_id"], round(r["score"], 6)))
    assert [d for d, _ in got[-1]] == [5000] and -2 not in got
    for query in [i for i, _ in docs if i % 4 == 0]:
        terms = set(words[query])
        scored = []
        for doc, own in words.items():
            tf = [own.count(w) for w in terms]
            if any(tf):
                scored.append((-round(sum(idf[w] * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(own) / average)) for w, n in zip(terms, tf)), 6), doc))
        assert got.get(query, []) == [(d, -s) for s, d in sorted(scored)[:5]]


@pytest.mark.parametrize("bar", [0.0, 0.9, 1.0])
def test_block_max_search_skips_but_never_loses(bar):
    rng = np.random.default_rng(1)
    df = np.array([1, 5, 90, 700, 700, 3000, 4990])
    docs = [np.sort(rng.choice(5000, n, replace=False)) for n in df]
    shard = search.Shard(5000, df, np.concatenate(docs), np.concatenate([rng.random(n) * 9 / np.log(n + 2) for n in df]))
    for terms in ([0], [6], [1, 2], [3, 5, 6], range(7)):
        total = shard.sums(np.array(terms))
        kth = np.sort(total)[-10]
        found, scores = search.block_max_wand(shard, np.array(terms), 10, bar * kth)
        assert found.tolist() == np.flatnonzero((total >= kth) & (total > 0)).tolist()
        assert (scores == total[found]).all()


@pytest.mark.parametrize("sums", [1, 2000, 10**6])
def test_limits_of_many_queries_hold_for_every_document(monkeypatch, sums):
    monkeypatch.setattr(search, "SUMS_PER_STEP", sums)
    rng = np.random.default_rng(2)
    df = np.array([2, 40, 300, 301, 650, 999])
    docs = [np.sort(rng.choice(1001, n, replace=False)) for n in df]
    shard = search.Shard(1001, df, np.concatenate(docs), rng.random(df.sum()) * 5)
    queries = [np.array(terms, int) for terms in ([], [0, 1], [5], [0, 2, 4], [1, 3, 4, 5], range(6))]
    limits = list(shard.limits(queries))
    assert len(limits) == len(queries)
    for terms, row in zip(queries, limits):
        common = shard.sums(terms[terms >= shard.common])
        assert (np.tile(row, search.BLOCK_DOCUMENTS) >= common).all()
        alone, given = search.block_max_wand(shard, terms, 10), search.block_max_wand(shard, terms, 10, limits=row)
        total = shard.sums(terms)
        expected = np.flatnonzero((total >= np.sort(total)[-10]) & (total > 0))
        assert alone[0].tolist() == given[0].tolist() == expected.tolist()
        assert (alone[1] == total[expected]).all() and (given[1] == total[expected]).all()


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_files_are_split_at_separators(spark, scratch_dir, block):
    files = {"a.bin": [5, 6, 0, 0, 7, 0], "b.bin": [0, 9, 9, 9, 9, 9, 9, 9, 1], "c.bin": [], "d.bin": [3]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(os.path.join(scratch_dir, name))
    found = token_files.document_token_counts(spark, scratch_dir, 0, block_tokens=block).orderBy("file", "document").collect()
    assert [(os.path.basename(r["file"]), *r[1:]) for r in found] == [
        ("a.bin", 0, 0, 2), ("a.bin", 1, 3, 0), ("a.bin", 2, 4, 1), ("b.bin", 0, 0, 0), ("b.bin", 1, 1, 8), ("d.bin", 0, 0, 1),
    ]


def test_preferences_share_their_first_turns(spark):
    # Made-up chat turns.
    turn = lambda role, text: (role, text)
    start = [turn("user", "hi"), turn("assistant", None)]
    rows = [
        (1, start + [turn("user", "a"), turn("assistant", "b")], start + [turn("user", "a"), turn("assistant", "c")]),
        (2, start, start), (3, None, start), (4, start, start[:1]), (5, [], None),
    ]
    pair = "array<struct<role:string,text:string>>"
    out = {r["id"]: r for r in preferences.format_preferences(spark.createDataFrame(rows, f"id int, chosen {pair}, rejected {pair}")).collect()}
    assert out[1]["prompt"] == "<|user|>\nhi\n<|assistant|>\n\n<|user|>\na\n"
    assert [tuple(s) for s in out[1]["chosen"]] == [("<|assistant|>\nb\n", True)]
    assert [tuple(s) for s in out[1]["rejected"]] == [("<|assistant|>\nc\n", True)]
    assert [out[i]["prompt_turns"] for i in (1, 2, 3, 4, 5)] == [3, 2, 0, 1, 0]
    assert [len(out[i]["rejected"]) for i in (2, 3, 4, 5)] == [0, 2, 0, 0] and out[2]["chosen"] == []
    clash = spark.createDataFrame([(1, "old", 7, start, start)], f"id int, Prompt string, prompt_turns int, chosen {pair}, rejected {pair}")
    again = preferences.format_preferences(clash)
    assert sorted(again.columns) == ["chosen", "id", "prompt", "prompt_turns", "rejected"] and again.first()["prompt_turns"] == 2


def test_toxicity_on_held_out_rows(spark, data_dir):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(spark, read("documents"), read("labels").where(~unseen))
    scored = toxicity.score_toxicity(read("documents"), model).select("row.doc_id", "score").join(read("labels").where(unseen), "doc_id").toPandas()
    flagged = scored["score"] >= 0.7
    assert flagged[scored["toxic"] == 1].mean() > 0.75 and flagged[scored["toxic"] == 0].mean() < 0.02


def test_toxicity_without_both_labels_is_constant(spark):
    docs = frame(spark, [(1, "a"), (2, None)])
    for labels in ([], [(1, 0)]):
        model = toxicity.fit_toxicity(spark, docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        assert [r["score"] for r in toxicity.score_toxicity(docs, model).collect()] == [0.0, 0.0]


def test_empty_tables(spark):
    docs = frame(spark, [])
    items = spark.createDataFrame([], "item_id int, text string")
    assert near_duplicates.near_duplicate_groups(spark, docs).count() == 0
    assert repeated_bytes.remove_repeated_bytes(spark, docs).count() == 0
    assert decontaminate.benchmark_hits(spark, docs, items).count() == 0
    assert decontaminate.drop_contaminated(spark, frame(spark, [(1, "a")]), items).count() == 1
    assert search.bm25_search(spark, docs, docs.select(F.col("doc_id").alias("query_id"), "text")).count() == 0


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_benchmark_hits_keep_rows_without_an_own_id(spark, block_bytes):
    docs = [(None, "a b c"), (None, "x y"), (7, "a b"), (7, "q x y"), (7, "q")]
    items = spark.createDataFrame([(1, "a b"), (2, "x y")], "item_id int, text string")
    found = decontaminate.benchmark_hits(spark, frame(spark, docs), items, block_bytes=block_bytes).collect()
    rows = [(r["doc_id"], r["n_words"], [tuple(s) for s in r["spans"]], r["items"]) for r in found]
    assert sorted(rows, key=str) == sorted(
        [(None, 3, [(0, 1)], ["1"]), (None, 2, [(0, 1)], ["2"]), (7, 2, [(0, 1)], ["1"]), (7, 3, [(1, 2)], ["2"]), (7, 1, [], [])], key=str
    )


def test_pipeline_drops_documents_that_agree_by_80_percent(spark):
    words = [f"w{i}" for i in range(104)]
    # 100 shingles each, 90 of them in both: 90 / 110 = 82 percent.
    docs = [(1, " ".join(words)), (2, " ".join(words[:94] + [f"v{i}" for i in range(10)])), (3, "another text")]
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, frame(spark, docs), "").collect()} == {1, 3}


def test_only_valid_card_numbers_are_replaced(spark):
    # Made-up numbers; none belongs to anyone.
    texts = ["order 9807915762804490 sent", "card 4111111111111111 used", "card 4111 1111 1111 1111 123 used", "4111111111111111 10.0.255.7 seen"]
    out = {r["doc_id"]: r["text"] for r in pseudonyms.pseudonymise(frame(spark, list(enumerate(texts))), "key").collect()}
    assert out[0] == texts[0]
    assert "4111" not in out[1] and re.fullmatch(r"card [0-9]{16} used", out[1])
    assert "4111 1111" not in out[2] and out[2].endswith(" 123 used")
    assert out[3].split()[0] == out[1].split()[1] and "10.0.255.7" not in out[3]


def test_pipeline_on_odd_rows_and_clashing_columns(spark, scratch_dir):
    # All texts are made up for the test.
    words = lambda seed, n: " ".join(f"w{(seed * 7919 + i * i * 31) % 9973}" for i in range(n))
    passage, copied = words(1, 12), words(2, 200)
    texts = {1: copied, 2: copied, 3: copied + " end", 4: f"{words(4, 30)} {passage} {words(5, 30)}", 5: None, 6: "", 7: "write to ann@example.org", 8: "x" * 1_000_000}
    texts |= {i: words(i, 40) + (" you stupid idiot" if i % 4 == 0 else "") for i in range(100, 200)}
    rows = [(i, t, 3, "old", [1], "kept") for i, t in texts.items()] + [(None, "no id", 3, "old", [1], "kept")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, N_tokens int, lossless string, token_ids array<int>, `a.b` string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100, 200)], "doc_id bigint, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id int, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch_dir)
    assert sorted(found.columns) == ["a.b", "doc_id", "lossless", "n_tokens", "text", "token_ids"]
    out = {r["doc_id"]: r for r in found.collect()}
    assert set(out) == {None, 1, 5, 6, 7, 8} | {i for i in range(100, 200) if i % 4}
    assert all(r["a.b"] == "kept" and r["lossless"] for r in out.values())
    assert out[5]["n_tokens"] == out[6]["n_tokens"] == 0 and "ann@example.org" not in out[7]["text"]
