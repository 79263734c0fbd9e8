"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import functools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from modelpoints.llm import (
    archives,
    context_tree,
    decontamination,
    language_id,
    mixing,
    order_minhash,
    preferences,
    quality,
    sharding,
    token_files,
)
from modelpoints.llm.components import connected_components
from modelpoints.llm.staging import likely_among, stored

COLUMNS = "doc_id long, text string, lang string, source string, kept string"


def _text(rng, n, words="the of and rain river stone house light garden window"):
    """Made-up prose."""
    return " ".join(rng.choice(words.split()) + rng.choice(["", "", "s", "ly", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Clean texts, copies, a near copy, repeated and null rows, and a clashing column name."""
    rng = random.Random(3)
    texts = [_text(rng, 120, " ".join(f"w{i}{c}" for c in "abcdef" for i in range(60)) + " the of and") for _ in range(20)]
    near = texts[0].split()
    near[60] = "changed"
    rows = [(i, t, "en", f"s{i % 3}", "x") for i, t in enumerate(texts)]
    rows += [(50, texts[1], "en", None, "x"), (51, " ".join(near), "en", "s0", "x")]
    rows += [rows[2], (None, texts[3], None, "s1", "x"), (60, None, "en", "s1", "x"), (61, "", "en", "s1", "x")]
    rows += [(62, "same " * 400, "en", "s2", "x"), (63, "?!\n\t", "en", "s2", "x")]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


def test_quality_counts(docs):
    for row in quality.with_verdict(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", {r["doc_id"]: r["text"] for r in docs.collect()}[row["doc_id"]] or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(inside))
    kept = quality.accepted(docs)
    assert kept.columns == docs.columns
    assert 62 not in {r["doc_id"] for r in kept.collect()}


def test_minimax_cuts_are_best():
    rng = random.Random(5)
    for _ in range(200):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        shards = rng.randint(1, 4)
        cuts = [0, *sharding.minimax_cuts(sizes, shards), len(sizes)]
        best = {0: 0}
        for _ in range(shards):
            best = {
                j: min(max(best[i], sum(sizes[i:j])) for i in best if i <= j) for j in range(len(sizes) + 1)
            }
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best[len(sizes)]


def test_shards_number_every_row(docs):
    rows = sharding.shard_by_size(docs, 4).collect()
    assert len(rows) == docs.count()
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    homes = {(r["text_crc32"], r["size"], r["shard"]) for r in rows}
    assert len(homes) == len({home[:2] for home in homes})
    assert sharding.shard_by_size(docs.limit(0), 4).count() == 0


def test_decontamination_finds_phrases(spark, docs):
    text = docs.where("doc_id = 5").first()["text"].split()
    items = spark.createDataFrame(
        [(1, " ".join(text[10:30]).upper()), (2, "nothing " * 12), (3, None), (4, "changed")], "item_id long, text string"
    )
    found = {r["doc_id"]: (r["n_hit"], r["items"]) for r in decontamination.contamination(docs, items).collect()}
    assert found[5] == (20, ["1"]) and found[51] == (1, ["4"])
    assert {i for i, (n, _) in found.items() if n} == {5, 51}
    clean = decontamination.without_benchmark(docs, items)
    assert clean.count() == docs.count() - 2 and clean.columns == docs.columns


def test_proximity_allows_words_between(spark):
    docs = spark.createDataFrame([(1, "alpha one two beta"), (2, "alpha one two three four beta")], "doc_id long, text string")
    windows = decontamination.benchmark_windows(spark.createDataFrame([(1, "alpha one beta")], "item_id long, text string"))
    places = decontamination.distinctive_terms(windows).where(F.col("place") != 1)
    index = decontamination.build_index(docs, places.select("term"))
    rarest = decontamination.rarest_terms(places, index)
    assert decontamination.intersect(index, rarest).count() == 0
    assert [r["id"] for r in decontamination.intersect(index, rarest, slack=1).collect()] == [1]


def test_mix_reaches_targets_and_takes_rows_whole(spark, docs):
    weights = spark.createDataFrame([("s0", 5.0), ("s1", 2.0), ("s2", 1.0), (None, 1.0)], "source string, weight double")
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    mixed = mixing.mix(docs, size, weights, budget_share=1.5, max_epochs=2)
    rows = mixed.collect()
    total = sum(r["size"] for r in rows)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * total)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2 + 1
        assert own[0]["target"] <= 2 * own[0]["source_size"] + 1e-6
    taken = mixing.take(docs, mixed)
    assert taken.count() == sum(r["copies"] for r in rows) and taken.columns == docs.columns


def test_near_duplicates_form_classes(docs):
    classes = {r["doc_id"]: r for r in order_minhash.duplicate_classes(docs).collect()}
    assert classes[51]["class_id"] == 0 and classes[50]["class_id"] == 1
    assert classes[5]["class_size"] == 1 and classes[60]["class_id"] == 60
    kept = order_minhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted([*range(20), 60, 61, 62, 63])


def test_stages_store_no_copy_of_the_texts(spark, docs, monkeypatch):
    kinds = []

    def noted(df, job):
        kinds.extend(kind for _, kind in df.dtypes)
        return stored(df, job)

    weights = spark.createDataFrame([("s0", 5.0), ("s1", 2.0), ("s2", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mix(docs, F.coalesce(F.octet_length("text"), F.lit(0)), weights, budget_share=1.5, max_epochs=2)
    classes = order_minhash.duplicate_classes(docs)
    monkeypatch.setattr(order_minhash, "duplicate_classes", lambda *_: classes)
    monkeypatch.setattr(order_minhash, "stored", noted)
    monkeypatch.setattr(mixing, "stored", noted)
    kept, taken = order_minhash.keep_one(docs), mixing.take(docs, mixed)
    assert kinds and not [kind for kind in kinds if kind.startswith("struct")]
    # The row that stands twice in the table is kept once, and mixed as often as both its copies say.
    assert kept.where("doc_id = 2").count() == 1
    copies = {r["doc_id"]: r["n"] for r in mixed.groupBy("doc_id").agg(F.sum("copies").alias("n")).collect() if r["n"]}
    assert {r["doc_id"]: r["count"] for r in taken.groupBy("doc_id").count().collect()} == copies


def test_near_duplicates_inside_a_family_of_similar_texts(spark):
    """Made-up letters from one template, below the similarity to each other, some with a near copy."""
    rng = random.Random(8)
    template = [f"t{i}" for i in range(200)]
    texts = []
    for i in range(400):
        own = [f"o{i}x{k}" for k in range(42)]
        texts.append(template + own)
        if i % 4 == 0:
            texts.append(template + own[:-20] + [f"c{i}x{k}" for k in range(20)])
    rng.shuffle(texts)
    texts = [" ".join(t) for t in texts]
    found, counts = order_minhash.shingles([t.encode() for t in texts])
    parts = np.split(found, np.cumsum(counts)[:-1])
    root = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if root[a] != root[b] and order_minhash.aligned_similarity(parts[a], parts[b], 0.8):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert len(set(root)) == 400
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    classes = {r["doc_id"]: r["class_id"] for r in order_minhash.duplicate_classes(docs).collect()}
    assert [classes[i] for i in range(len(texts))] == root


def test_few_rows_without_a_key_pass(spark):
    rows = spark.range(20_000).selectExpr("CAST(id AS string) AS node", "id")
    passed = {r["id"] for r in likely_among(rows, "node", rows.where("id % 50 = 0").select("node")).collect()}
    assert passed >= set(range(0, 20_000, 50)) and len(passed) < 600
    assert likely_among(rows, "node", rows.where("id < 0")).count() == 0


def test_only_texts_of_candidate_pairs_are_shuffled(spark, docs, monkeypatch):
    plans = []

    def noted(df, job):
        if job == "texts":
            plans.append(df._jdf.queryExecution().executedPlan().toString().splitlines())
        return stored(df, job)

    monkeypatch.setattr(order_minhash, "stored", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        order_minhash.text_classes(docs)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plans
    for plan in plans:
        # Operators stand below those that read them: the filter comes before the first shuffle of texts.
        shuffle = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning(node" in line)
        marked = next(i for i, line in enumerate(plan) if "array_contains(_marks" in line)
        between = [line for line in plan[shuffle + 1 : marked] if "Exchange" in line]
        assert shuffle < marked and not between


def test_alignment_respects_order():
    a = np.arange(100, dtype=np.uint64)
    assert order_minhash.aligned_similarity(a, a, 0.8) == 1
    assert order_minhash.aligned_similarity(a, a[:85], 0.8) == 0.85
    assert order_minhash.aligned_similarity(a, a[::-1].copy(), 0.8) == 0


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = docs.union(spark.createDataFrame([(70, "É<|endoftext|> don't  A1b,c", "fr", "s1", "x")], COLUMNS))
    token_files.write_tokens(odd, str(tmp_path / "t"), token_files.read_tokenizer(path), end_id=2)
    stored = token_files.read_tokens(spark, str(tmp_path / "t"))
    expected = Counter(
        (r["doc_id"], *tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2) for r in odd.collect()
    )
    assert Counter((r["doc_id"], *r["tokens"]) for r in stored.collect()) == expected
    index = token_files.token_index(stored).orderBy("start").collect()
    assert [r["start"] for r in index] == [0, *np.cumsum([r["n_tokens"] for r in index])[:-1]]
    assert token_files.read_tokens(spark, str(tmp_path / "t"), ids=[70]).count() == 1


def test_context_tree_predictions_add_up_to_one():
    """The chances of all next bytes after any context sum to 1, and repetition is cheap."""
    data = b"\xff" * 5 + b"abracadabra " * 50
    counts = Counter(int.from_bytes(data[i - 5 : i + 1], "big") for i in range(5, len(data)))
    contexts = {key >> 8 for key in counts} | {int.from_bytes(b"zzzzz", "big"), int.from_bytes(b"zzzra", "big")}
    runs = pd.DataFrame([(c << 8 | byte, counts[c << 8 | byte]) for c in contexts for byte in range(256)], columns=["key", "n"])
    found = context_tree.predictions(runs, context_tree.top_mixture(context_tree.part_roots(runs)))
    chances = 10.0 ** found["log10"]
    assert np.allclose(chances.groupby(found["key"] // 256).sum(), 1, atol=1e-3)
    of = dict(zip(found["key"], found["log10"]))
    assert of[int.from_bytes(b"abraca", "big")] > of[int.from_bytes(b"zzzzzz", "big")]


def test_rare_contexts_enter_the_scores(spark):
    """In made-up texts, a passage known from a few training texts among many others is cheap."""
    rng = random.Random(4)
    rows = [(i, "".join(rng.choice("abcdefgh ") for _ in range(2000))) for i in range(200)]
    rows += [(1000 + i, "quixotic jumping wizards vex") for i in range(8)] + [(2001, "quixotic jumping wizards vex"), (2002, "vexquiz citojux gnipmiw sdraz")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["score"] / r["n_bytes"] for r in context_tree.score_texts(docs, F.col("doc_id") < 2000).collect()}
    assert found[2001] > -1 and found[2002] < 2 * found[2001]


def _tree_score(training: list[str], text: str) -> float:
    """log10 probability of ``text`` by the definition of context-tree weighting, node by node."""

    def decisions(text: str):
        data = b"\xff" * context_tree.DEPTH + text.encode() + b"\xff"
        for end in range(context_tree.DEPTH, len(data)):
            bits = f"{data[end]:08b}"
            for i in range(8):
                yield [(data[end - d : end], bits[:i]) for d in range(context_tree.DEPTH + 1)], int(bits[i])

    counts, longer = {}, {}
    for trained in training:
        for nodes, bit in decisions(trained):
            for d, node in enumerate(nodes):
                counts.setdefault(node, [0, 0])[bit] += 1
                longer.setdefault(node, set()).update(nodes[d + 1 : d + 2])

    def own(node):
        zeros, ones = counts.get(node, (0, 0))
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def weighted(node):
        if len(node[0]) == context_tree.DEPTH:
            return own(node)
        return np.logaddexp(own(node), sum(weighted(n) for n in longer.get(node, ()))) - math.log(2)

    score = 0.0
    for nodes, bit in decisions(text):
        chance, reach = 0.0, 1.0
        for node in nodes:
            seen = counts.get(node, (0, 0))
            last = len(node[0]) == context_tree.DEPTH
            stop = 1.0 if last else math.exp(own(node) - math.log(2) - weighted(node))
            chance += reach * stop * (seen[bit] + 0.5) / (sum(seen) + 1)
            reach *= 1 - stop
        score += math.log10(chance)
    return score


def test_scores_equal_the_definition(spark):
    """Made-up texts, scored by plain word counts and by a tree that is worked out node by node."""
    texts = ["the cat sat on the mat", "The cat ate", "", None, "a rat sat on a cat", "the the the the", "été à Paris\tthe end", "zebra the cat"]
    docs = spark.createDataFrame(list(enumerate(texts * 2)), "doc_id long, text string").repartition(3)
    training = [t or "" for i, t in enumerate(texts * 2) if i % 4 != 1]
    tokens = lambda text: [*text.lower().split(), None]
    counts = Counter(token for text in training for token in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    for row in context_tree.score_texts(docs, F.col("doc_id") % 4 != 1).collect():
        text = (texts * 2)[row["doc_id"]] or ""
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in tokens(text))
        assert (row["n_tokens"], row["train_tokens"]) == (len(tokens(text)), total)
        assert row["n_known"] == sum(counts[t] > 0 for t in tokens(text))
        assert row["base_score"] == pytest.approx(base) and row["score"] == pytest.approx(_tree_score(training, text), rel=1e-5)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 120)] + [(200, 200), (131, 130), (130, 131)]
    found = connected_components(spark.createDataFrame([(f"{a:03}", f"{b:03}") for a, b in links], "a string, b string"))
    expected = {f"{i:03}": "000" for i in range(41)} | {f"{k:03}": "100" for k in range(100, 120)} | {"130": "130", "131": "130"}
    assert sorted(map(tuple, found.collect())) == sorted(expected.items())


def test_scores_cover_odd_rows(docs):
    rows = context_tree.score_texts(docs, F.col("doc_id") % 2 == 0).collect()
    assert len(rows) == docs.count() and all(r["score"] < 0 and r["base_score"] < 0 for r in rows)
    assert {r["n_tokens"] for r in rows if r["doc_id"] in (60, 61)} == {1}


def test_languages_of_held_out_texts(spark):
    """Made-up words with the endings of four languages."""
    rng = random.Random(1)
    endings = {"en": "ing the tion", "de": "ung der keit", "fr": "eux une ité", "es": "ción los ado"}
    rows = [
        (i, " ".join(rng.choice("bar mol tan ri".split()) + rng.choice(e.split()) for _ in range(30)), lang, None, None)
        for i, (lang, e) in enumerate(list(endings.items()) * 40)
    ]
    docs = spark.createDataFrame([*rows, (900, None, "en", None, None), (901, "12 34", None, None, None)], COLUMNS)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, F.floor(F.col("doc_id") / 4) % 4 != 0).collect()}
    assert found[900] == found[901] == "und"
    assert sum(found[r[0]] == r[2] for r in rows) >= 0.95 * len(rows)
    assert {r["lang_pred"] for r in language_id.identify(docs, F.lit(False)).collect()} == {"und"}


def test_copies_do_not_crowd_out_a_language(spark):
    """Made-up words; nearly all German rows are copies of one text."""
    rng = random.Random(2)
    endings = {"en": "ing the tion", "de": "ung der keit"}
    rows = [
        (" ".join(rng.choice("bar mol tan ri".split()) + rng.choice(e.split()) for _ in range(30)), lang)
        for lang, e in endings.items() for _ in range(40)
    ]
    copies = spark.range(200_000).select(F.lit("molung tander rikeit").alias("text"), F.lit("de").alias("lang"))
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string").union(copies), "text", "lang")
    found, _ = model.predict([text.encode() for text, _ in rows])
    assert list(found) == [lang for _, lang in rows]


def test_preferences_share_their_prompt(spark):
    """Made-up chat turns."""
    schema = "conv_id long, turn long, role string, text string"
    chosen = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (2, 0, "user", None)], schema)
    rejected = spark.createDataFrame([(1, 0, "user", "Hi"), (1, 1, "assistant", "No")], schema)
    rows = {r["conv_id"]: r for r in preferences.format_preferences(chosen, rejected).collect()}
    assert rows[1]["prompt"] == "<|user|>\nHi\n" and rows[1]["prompt_turns"] == 1
    (start, end), = rows[1]["chosen_mask"]
    assert rows[1]["chosen"][start:end] == "Hello\n" and rows[1]["rejected"].endswith("No\n")
    assert rows[2]["prompt"] == "" and rows[2]["rejected"] == ""


def test_archives_round_trip(spark, tmp_path):
    """Two made-up ARC files, one of each version, with bytes that are no valid text."""
    body = b"\xff\x00\r\n\r\nWARC/1.0\r\n" * 80
    http = b"HTTP/1.1 200 OK\r\nX-N: %d\r\n\r\n"
    for version, line in ((b"1", b"http://a/ 1.2.3.4 20080430204825 text/html %d\n"), (b"2", b"http://b/ 1.2.3.4 20080430204825 text/html 200 - - 0 f %d\n")):
        block = version + b" 0 Made\nURL\n"
        record = http % int(version) + body
        data = b"filedesc://x 0.0.0.0 20080430204825 text/plain %d\n" % len(block) + block + b"\n" + line % len(record) + record + b"\n"
        (tmp_path / "arc").mkdir(exist_ok=True)
        (tmp_path / "arc" / f"{version.decode()}.arc").write_bytes(data)
    number = archives.http_header(F.col("head"), "X-N").cast("int")
    records = archives.with_warc_fields(archives.read_arc(spark, str(tmp_path / "arc")), order=number)
    archives.write_warc(records, str(tmp_path / "warc"))
    rows = {r["url"]: r for r in archives.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert bytes(rows["http://b/"]["payload"]) == body and rows["http://b/"]["record_type"] == "response"
    assert rows["http://a/"]["record_type"] == "revisit" and rows["http://a/"]["refers_to"] == rows["http://b/"]["record_id"]
    assert rows["http://a/"]["date"] == "2008-04-30T20:48:25Z"
    assert not rows["http://a/"]["payload"]
