"""Ranked search, text likelihood and conversation repair against brute force on small made-up rows."""

from __future__ import annotations

import itertools
import math
import pickle
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderstar.llm import jobs
from orderstar.llm.conversation_repair import cheapest_edits, plan_repairs, repaired_digests, repaired_turns
from orderstar.llm.ranked_search import ranked_search
from orderstar.llm.text_likelihood import text_likelihood, train_pair_model

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
TURN = "conv_id long, turn long, role string, text string, extra int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeÉé9") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    texts = [None, "", " \t", "...", "A-a É", "a\x00b"]
    texts += [rng.choice([" ", "\n", ", "]).join(rng.choices(words, range(300, 0, -1), k=rng.randint(1, 60))) for _ in range(60)]
    texts += [texts[9]] * 25 + [" ".join(words * 30)]
    rows = [(k * 7 % 101, text, -1.0) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(4).cache()


def _ranked(docs: list, items: dict, k: int) -> list[tuple]:
    bags = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    bags = [(i, bag, bag.total()) for i, bag in bags if bag]
    n_docs, length, held = len(bags), sum(n for *_, n in bags), Counter(t for _, bag, _ in bags for t in bag)
    out = []
    for item, text in items.items():
        scores = []
        for i, bag, n in bags:
            norm = 10 + 90 * n * n_docs // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * norm))
                                for t in set(TERM.findall(text.translate(LOWER))) & bag.keys()), i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(out)


def test_search_equals_brute_force(spark, docs):
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    items = {n: " ".join((t or "").split()[:9]) for n, (_, t) in enumerate(texts[:40])} | {90: "unheard-of", 91: "?"}
    # The last item comes on two rows.
    rows = [(n, t) for n, t in items.items()] + [(7, "a 9"), (50, None)]
    items[7] += " a 9"
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    for block_terms in (500_000, 20):
        got = ranked_search(docs, benchmark, k=4, block_terms=block_terms)
        assert sorted(map(tuple, got.collect())) == _ranked(texts, items, 4)
    assert ranked_search(docs.limit(0), benchmark).count() == ranked_search(docs, benchmark.limit(0)).count() == 0
    nameless = docs.where("doc_id = 63").select(F.lit(None).cast("long").alias("doc_id"), "text")
    assert {r.doc_id for r in ranked_search(nameless.union(nameless), benchmark).collect()} <= {None}


def test_base_scores_are_exact_and_do_not_depend_on_the_bounds(spark, docs):
    texts = {r.doc_id: [*WORD.findall((r.text or "").translate(LOWER)), None] for r in docs.collect()}
    counts = Counter(w for i, words in texts.items() if i % 3 for w in words)
    total = counts.total() + len(counts) + 1
    want = {i: (len(words), sum(w in counts for w in words), sum(math.log10((counts[w] + 1) / total) for w in words)) for i, words in texts.items()}
    learned = docs.where("doc_id % 3 != 0")
    runs = []
    for part_keys, bounds in ((4_000_000, {}), (500, {"most_bytes": 300, "head": 20})):
        rows = text_likelihood(docs, train_pair_model(learned, part_keys=part_keys), F.col("doc_id"), **bounds).collect()
        assert {r.kept: (r.n_tokens, r.n_known) for r in rows} == {i: w[:2] for i, w in want.items()}
        assert all(r.base_score == pytest.approx(want[r.kept][2]) and r.score < 0 for r in rows)
        runs.append({r.kept: r.score for r in rows})
    # Slices of another size rarely mistake one pair for another, so scores move little.
    assert sum(runs[0].values()) == pytest.approx(sum(runs[1].values()), rel=0.05)
    seen = [i for i in texts if i % 3 and len(texts[i]) > 9]
    assert sum(runs[0][i] for i in seen) > 0.9 * sum(want[i][2] for i in seen)
    nothing = text_likelihood(docs, train_pair_model(docs.limit(0)), F.col("doc_id")).collect()
    assert {(r.n_known, r.base_score, r.score) for r in nothing} == {(0, 0.0, 0.0)}


def test_filters_reach_the_workers_through_the_shared_folder(docs):
    model = train_pair_model(docs)
    filters = list(model.filters(1 << 30))
    assert sum(int(f.sizes.sum()) for f in filters) > 2000 > len(pickle.dumps(filters))


def _cheapest(symbols: list[int]) -> tuple[int, str]:
    """All edit sequences without needless inserts, tried one by one."""
    best = []
    for edits in itertools.product("DKR", repeat=len(symbols)):
        for inserts in itertools.product(range(3), repeat=len(symbols) + 1):
            roles, cost, text = "", 2 * sum(inserts), "I" * inserts[0]
            due = lambda: "a" if roles[-1:] == "u" else "u"
            for _ in range(inserts[0]):
                roles += due()
            for symbol, edit, more in zip(symbols, edits, inserts[1:], strict=True):
                if symbol == 8 and edit != "D":
                    break
                cost += {"D": 3, "K": 0, "R": 2}[edit] + (edit != "D" and symbol > 3)
                roles += {"D": "", "K": "suax"[symbol % 4], "R": due()}[edit]
                text += edit + "I" * more
                for _ in range(more):
                    roles += due()
            else:
                if re.fullmatch("(s?(ua)+)?", roles):
                    best.append((cost, text))
    return min(best)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(2)
    for size in [0, 1, 2, 3, 4, 5] * 5:
        symbols = [rng.choice([0, 1, 1, 2, 2, 3, 5, 6, 7, 8]) for _ in range(size)]
        assert cheapest_edits(np.array(symbols, np.int64)) == _cheapest(symbols), symbols
    # Far longer than a block; every pair is sound.
    assert cheapest_edits(np.array([0] + [1, 2] * 5000)) == (0, "K" * 10001)


def test_repaired_conversations(spark):
    # Made-up chats: sound; blank, repeated and unfinished turns; null and unknown values; a lone system turn.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
            (2, 3, "user", "Why?"), (2, 3, "user", "Why?"), (2, 6, "assistant", "Because"), (2, 7, "user", " \n"),
            (3, None, None, None), (3, None, "tool", "42."), (3, 4, "assistant", "So 42. "), (4, 0, "system", "Alone.")]
    turns = spark.createDataFrame([(*r, 0) for r in rows], TURN)
    plan = plan_repairs(turns)
    assert {r.conv_id: tuple(r)[1:] for r in plan.collect()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 1, 7, "KDKD"), 3: (0, 1, 0, 0, 2, 5, "DRK"), 4: (0, 0, 0, 0, 0, 3, "D")}
    repaired = repaired_turns(turns, plan)
    assert sorted((r.conv_id, r.place, r.role, r.text) for r in repaired.collect()) == [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 3, "assistant", "Hello."),
        (2, 1, "user", "Why?"), (2, 2, "assistant", "Because"), (3, 1, "user", "42."), (3, 2, "assistant", "So 42. ")]
    want = spark.createDataFrame([("user:Why?\nassistant:Because",)], "text string").select(F.sha2("text", 256)).first()[0]
    assert dict(map(tuple, repaired_digests(repaired).collect()))[2] == want
    assert plan_repairs(turns.limit(0)).count() == 0


def test_jobs_return_a_row_for_every_document_and_item(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "benchmark"))
    scores = jobs.log_probabilities(spark, sf0001).collect()
    assert len(scores) == docs.count() and len({r.train_tokens for r in scores}) == 1
    held = [r for r in scores if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    best = jobs.best_documents(spark, sf0001).where("rank = 1")
    assert best.count() == items.count()


def test_any_share_of_hashes_can_be_drawn(spark):
    from orderstar.llm.columns import unit_interval
    hashes = spark.createDataFrame([(-(1 << 63),), (-(1 << 63) + (1 << 30),), (0,), ((1 << 63) - 1,)], "hash long")
    shares = [r[0] for r in hashes.select(unit_interval(F.col("hash"))).collect()]
    assert shares[0] == 0 < shares[1] < 1e-9 and shares[2:] == [0.5, 1.0]


def test_signs_that_are_no_letters_have_no_language(spark):
    from orderstar.llm.language_id import LanguageModel, features, identify_languages
    model = LanguageModel.train(np.stack([features(t) for t in ("the cat", "le chat")]), ["en", "fr"])
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(["½ ²", "①", "Ⅷ", "7_", None, "a1"])], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in identify_languages(docs, model).orderBy("doc_id").collect()] == [True] * 5 + [False]
