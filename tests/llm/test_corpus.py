"""Corpus operators against brute-force versions, exact round trips and odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartlens.llm import (
    exact,
    language,
    language_model,
    mixing,
    neighbours,
    pieces,
    quality,
    secrets,
    simhash,
    token_counts,
)
from cartlens.llm.components import connected_components
from cartlens.llm.vocabulary import read_model, vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, hash string, size string, fp string"
WORDS = "the of and to in that was with from this river stone light under winter garden".split()


def made_up_text(seed: int, words: int = 60) -> str:
    """Invented prose."""
    chooser = random.Random(seed)
    return " ".join(chooser.choice(WORDS) + chooser.choice(["", "s", "ly"]) for _ in range(words))


def odd_rows() -> list[tuple]:
    """Nulls, empty and very long texts, repeated rows, ties and columns whose names operators use too."""
    texts = [None, "", " \t\n ", "one", "ONE", "one  two\tthree", "one two three", made_up_text(1), made_up_text(1),
             made_up_text(1) + " more", "x" * 30_000, made_up_text(2, 20_000), "漢字 🙂 \0 é", "!!! ### 123"]
    rows = [(i, t, ["en", "de", None][i % 3], ["b", "a", None][i % 3], "h", "s", "f") for i, t in enumerate(texts)]
    return [*rows, rows[7], (None, "no id", "en", "a", None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def operators(docs):
    wanted = docs.withColumn("wanted", F.length("text") % 2 == 0)
    return {
        "simhash": simhash.near_duplicates(docs), "exact": exact.exact_duplicates(docs),
        "mixing": mixing.mix_sources(docs), "language": language.identify_language(docs, docs),
        "model": language_model.score_texts(docs, docs), "quality": quality.select_quality(docs, wanted),
        "secrets": secrets.find_secrets(docs), "ids": docs.select(pieces.encode(F.col("text")).alias("ids")),
        "tokens": docs.select(token_counts.count_tokens(F.col("text")).alias("n")),
    }


def test_every_row_of_odd_tables_gets_a_result(odd):
    assert {name: df.count() for name, df in operators(odd).items()} == dict.fromkeys(operators(odd), len(odd_rows()))


def test_empty_tables_give_empty_results(none):
    assert all(df.count() == 0 for df in operators(none).values())


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in range(7, 40)}


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i:i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(odd):
    found = [r for r in simhash.near_duplicates(odd).collect() if r["doc_id"] is not None]
    texts = {r[0]: r[1] for r in odd_rows()}
    prints = {i: plain_simhash(texts[i]) for i in texts if i is not None and len(texts[i] or "") < 50_000}
    assert {r["doc_id"]: r["fp"] % 2**64 for r in found if r["doc_id"] in prints} == prints
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[4] == 3 and groups[8] == 7


@pytest.mark.parametrize("block_rows", [50, 1 << 17])
def test_links_connect_exactly_the_near_fingerprints(spark, block_rows):
    chooser = random.Random(4)
    centre = chooser.getrandbits(64)
    flip = lambda x, n: x ^ sum(1 << b for b in chooser.sample(range(64), n))
    prints = {flip(centre, chooser.randint(0, 4)) for _ in range(300)} | {chooser.getrandbits(64) for _ in range(300)}
    prints |= {flip(x, 4) for x in list(prints)[:200]} | {flip(x, 5) for x in list(prints)[:200]}
    rows = np.array(sorted(prints), np.uint64)
    near = np.bitwise_count(rows[:, None] ^ rows[None, :]) <= 4
    label = np.arange(len(rows))
    while (lower := np.where(near, label[None, :], len(rows)).min(axis=1)).tolist() != label.tolist():
        label = lower
    links = simhash.near_links(spark.createDataFrame([(int(x),) for x in rows.view(np.int64)], "fp long"), 4, block_rows)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    mine = {}
    for x, group in zip(rows.view(np.int64).tolist(), label.tolist(), strict=True):
        mine.setdefault(group, set()).add(found.get(x, x))
    assert all(len(s) == 1 for s in mine.values()) and len({min(s) for s in mine.values()}) == len(mine)


@pytest.mark.parametrize(("bits", "capacity"), [(64, 200_000), (2, 1)])
def test_exact_duplicates_also_with_colliding_hashes(odd, bits, capacity):
    rows = [r for r in exact.exact_duplicates(odd, bits, capacity).collect() if r["doc_id"] is not None]
    line = {i: re.sub("[ \t-\r]+", " ", t or "") for i, t, *_ in odd_rows() if i is not None}
    everything = [re.sub("[ \t-\r]+", " ", t or "") for _, t, *_ in odd_rows()]
    for r in rows:
        text = line[r["doc_id"]]
        assert r["keep_id"] == min(i for i in line if line[i] == text)
        assert (r["group_size"], r["kept"]) == (everything.count(text), r["keep_id"] == r["doc_id"])
        assert bytes(r["digest"]) == hashlib.sha256(text.encode()).digest()


def test_mix_meets_targets_within_one_document(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 7 % 90)), "abcd"[min(3, i % 9)] if i % 9 < 8 else None) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, group_rows=16).toPandas()
    again = mixing.mix_sources(docs.repartition(7), group_rows=16).toPandas()
    assert dict(zip(mix.doc_id, mix.copies, strict=True)) == dict(zip(again.doc_id, again.copies, strict=True))
    assert len(mix) == 3000 and mix.copies.between(0, 2).all()
    for _, part in mix.groupby("source", dropna=False):
        assert abs((part["size"] * part["copies"]).sum() - part["target"].iloc[0]) <= 90
    assert mix.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(1.5 * mix["size"].sum())


def test_targets_share_what_full_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 0)], "source string, source_size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == pytest.approx({"a": 20.0, "b": 295 * 2 / 3, "c": 295 / 3, None: 0.0})


def test_ids_counts_and_texts_equal_the_library():
    model = read_model()
    library, encoder, decoder = vocabulary(model).library, pieces.encoder(model), pieces.decoder(model)
    chooser = random.Random(6)
    parts = ["a", "th", " the", "  ", "\n", "\r\n", "\t", "▁", "é", "漢", "🙂", "<s>", "<0x0A>", "12", "==", "{", "\0", "ab"]
    texts = ["".join(chooser.choices(parts, k=chooser.randint(0, 30))) for _ in range(3000)]
    texts += [" " * 70, "a" * 900, made_up_text(3, 3000), ""]
    expected = library.encode(texts)
    assert [encoder.encode(t).tolist() for t in texts] == expected
    assert token_counts.counter(model).tokens(texts) == list(map(len, expected))
    assert [decoder.decode(ids) for ids in expected] == [library.decode(ids) for ids in expected]


def test_spark_columns_round_trip(odd):
    found = odd.select("text", pieces.encode(F.col("text")).alias("ids")).select(
        "text", pieces.decode(F.col("ids")).alias("back")).collect()
    assert all(r["back"] == (r["text"] or "") for r in found)


@pytest.mark.parametrize("scale", [0.0, 1.0])
def test_nearest_vectors_reach_recall_and_rank_exactly(spark, scale):
    made = np.random.default_rng(1)
    vectors = made.normal(size=(3000, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True) * (1 + scale * made.random((3000, 1)))
    vectors[100:140] = vectors[99]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [None] * 24), (9004, [float("nan")] * 24), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), 10, min_candidates=1500, min_probes=8).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = sorted(range(3000), key=lambda i: (-round(scores[i], 12), i))[:10]
        hits += len(set(best) & set(part["vec_id"]))
        assert part.sort_values("rank")["score"].is_monotonic_decreasing and len(part) == 10
        assert np.allclose(part["score"], scores[part["vec_id"]])
    assert hits / (150 * 10) >= 0.9
    tied = found[found["query_id"] == 120].sort_values("rank")["vec_id"].tolist()
    assert tied == list(range(99, 109))


def test_recall_on_many_clustered_vectors_of_unequal_norm(spark):
    made = np.random.default_rng(5)
    centres = made.normal(size=(40, 64))
    cluster = np.minimum(made.geometric(0.1, 52_000) - 1, 39)
    vectors = centres[cluster] + 0.5 * made.normal(size=(52_000, 64))
    vectors *= np.exp(0.5 * made.normal(size=(52_000, 1)))
    vectors[7] *= 1000
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(52_000), "embedding": list(vectors)}))
    asked = [*range(0, 52_000, 1000), *np.flatnonzero(cluster == 39)[:20].tolist()]
    found = neighbours.nearest(table, table.where(F.col("vec_id").isin(asked)), 20).toPandas()
    hits = []
    for query in asked:
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        mine = found[found["query_id"] == query]["vec_id"]
        assert len(mine) == 20
        hits.append(len(set(np.argsort(-scores)[:20]) & set(mine)) / 20)
    assert np.mean(hits) >= 0.9 and min(hits) >= 0.5, (np.mean(hits), sorted(hits)[:20])


def test_a_near_vector_repeated_many_times_counts_once(spark):
    made = np.random.default_rng(3).normal(size=(60, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(made)] + [(60, (made[0] * 2).tolist())] * 30
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id = 0"), 20).orderBy("rank").collect()
    scores = np.append(made, [made[0] * 2], axis=0) @ made[0]
    scores[0] = -np.inf
    assert [r["vec_id"] for r in found] == np.argsort(-scores)[:20].tolist()


def test_language_and_quality_on_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 3 == 0
    found = language.identify_language(docs.where(held_out), docs.where(~held_out))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    rated = docs.join(labels.select("doc_id", (F.col("quality") == 1).alias("wanted")), "doc_id")
    kept = quality.select_quality(docs, rated.where(~held_out)).join(rated.where(held_out), "doc_id").toPandas()
    assert kept[kept["wanted"]]["kept"].mean() > 0.97 and kept[~kept["wanted"]]["kept"].mean() < 0.15


def test_kth_largest_is_exact(spark):
    values = [float(v) for v in np.random.default_rng(2).normal(size=2000)] + [0.5] * 50 + [None]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted((v for v in values if v is not None), reverse=True)
    assert [quality.kth_largest(table, "v", k, few=20) for k in (1, 700, 2050, 2051)] == \
        [ordered[0], ordered[699], ordered[2049], None]


def test_language_model_beats_word_frequencies_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    scored = language_model.score_texts(docs, docs.where("doc_id % 10 <> 0")).where("doc_id % 10 = 0").toPandas()
    assert scored["score"].sum() > scored["base_score"].sum() and len(scored) == 100


def test_language_model_learns_the_order_of_rare_words(spark):
    told = [(i, " ".join(f"w{i}x{k}" for k in range(4))) for i in range(1500)]
    turned = [(i + 5000, " ".join(reversed(text.split()))) for i, text in told]
    training = spark.createDataFrame(told * 3, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(
        spark.createDataFrame(told + turned, training.schema), training).collect()}
    assert all(scores[i] > scores[i + 5000] + 3 for i, _ in told)


@pytest.mark.parametrize("weight", [0.01, 3.0, 400.0])
def test_tables_are_drawn_from_their_distribution(weight):
    exact = language_model.seatings(0.6)
    chances = np.exp(exact[512, 1:] + np.arange(1, 513) * np.log(weight) - np.logaddexp.reduce(
        exact[512, 1:] + np.arange(1, 513) * np.log(weight)))
    mean = (chances * np.arange(1, 513)).sum()
    for customers in (512, 513):  # the last drawn exactly and the first drawn from the binomial distribution
        tables = language_model.draw_tables(np.full(4000, customers), np.full(4000, weight), 0.6, np.arange(4000), 1)
        assert tables.mean() == pytest.approx(mean, rel=0.03)


def test_frequency_scores_equal_their_formula(spark):
    docs = spark.createDataFrame([(1, "a b A"), (2, "b zz"), (3, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in language_model.score_texts(docs, docs.where("doc_id = 1")).collect()}
    chance = lambda seen: np.log10((seen + 0.1) / (4 + 0.1 * 4))
    assert found[2]["base_score"] == pytest.approx(chance(1) + chance(0) + chance(1))
    assert [(found[i]["n_tokens"], found[i]["n_known"]) for i in (1, 2, 3)] == [(4, 4), (3, 2), (1, 1)]


def test_secret_spans_equal_plain_patterns_and_random_tokens_are_added(spark):
    chooser = random.Random(8)
    draw = lambda alphabet, n: "".join(chooser.choices(alphabet, k=n))
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    # the credentials below are made up for this test
    texts = [made_up_text(i) + f" é🙂 token=token: {draw(letters, 9)} API_KEY = '{draw(letters, 20)}' "
             f"AKIA{draw(letters[:26], chooser.randint(12, 20))} {draw('0123456789abcdef', 40)} extraordinarilylongidentifier "
             + (draw(letters, 40) if i % 20 == 0 else "") for i in range(60)]
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    kinds = ((r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             ("AKIA[A-Z0-9]+", 0, 20), ("[0-9a-f]+", 0, 24))
    for r in rows:
        text = texts[r["doc_id"]]
        plain = sorted((m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(kinds)
                       for m in re.finditer(pattern, text) if len(m[group]) >= least)
        assert [(s["start"], s["kind"], s["end"]) for s in r["spans"] if s["kind"] < 3] == plain
        added = [text[s["start"]:s["end"]] for s in r["spans"] if s["kind"] == 3]
        assert "extraordinarilylongidentifier" not in added
        assert r["doc_id"] % 20 or text[-40:] in added


def test_tokenizer_folder_is_a_parameter():
    assert read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")) == read_model()
