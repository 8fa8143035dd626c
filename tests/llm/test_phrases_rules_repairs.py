"""Collocations, text rules and conversation repair against plain computations, on small invented tables with odd rows."""

import collections
import hashlib
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventsieve.llm import jobs, phrase_stripes, text_divergence, turn_repair

DOCS = "doc_id long, text string, lang string, words string, n int, common string, part int"
TURNS = "conv_id long, turn long, role string, text string, place int, fault string"


def made_up_texts():
    """Invented texts with frequent phrases, stops inside them, line ends, tabs, capitals, blanks and a long one."""
    rng = random.Random(3)
    words = ["new", "York", "city", "of", "the", "a", "house", "é", "Zoë"]

    def text(n):
        return "".join(rng.choice(words) + rng.choice([" "] * 8 + [". ", "\n", "\t", ","]) for _ in range(n))

    fixed = "New York City hall, the end. " * 4
    return [(fixed + text(rng.randint(0, 60)), rng.choice(["en", None, "und"])) for _ in range(60)] + [
        (None, "en"), ("", None), (" \n ", "en"), ("one", "fr"), (text(4000), "en"),
    ]


def test_counting_takes_little_memory():
    rng = random.Random(1)
    text = " ".join(f"word{rng.randrange(900)}" for _ in range(600_000))
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text])], ["lang", "text"])
    tracemalloc.start()
    try:
        stripes = list(phrase_stripes._stripe_counter([0], 0, None, {})(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert stripes[0].num_rows > 1 and peak < 33 * len(text)


def test_counts_take_little_more_room_than_their_words():
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([" ".join(f"w{i:05}" for i in range(5000))])], ["lang", "text"])
    stripes = list(phrase_stripes._stripe_counter([0], 0, None, {})(iter([batch])))
    assert sum(s["next"].nbytes + s["n"].nbytes for s in stripes) < 5000 * (len("w00000") + 8)


def plain_collocations(rows, least, top):
    counts = collections.defaultdict(collections.Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, count in counts.items():
        total = sum(n for phrase, n in count.items() if len(phrase) == 1)
        frequent = {p: n for p, n in count.items() if len(p) > 1 and n >= least}
        found = []
        for p, a in frequent.items():
            inside = [n for q, n in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not inside or 100 * max(inside) < 80 * a:
                score, _, left, right = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for i, (score, a, phrase, left, right) in enumerate(sorted(found)[:top]):
            out.add((lang, i + 1, phrase.decode(), -a, left, right, total, -score))
    return out


@pytest.mark.parametrize("block", [1 << 22, 200])
def test_collocations_equal_plain_counts(spark, monkeypatch, block):
    monkeypatch.setattr(phrase_stripes, "BLOCK_BYTES", block)
    rows = made_up_texts()
    docs = spark.createDataFrame([(1, t, lang, None, None, "x", 7) for t, lang in rows], DOCS).repartition(3)
    for top in (5, 2000):
        assert {tuple(r) for r in phrase_stripes.collocations(docs, 30, top).collect()} == plain_collocations(rows, 30, top)


def test_no_documents_give_no_collocations_and_no_verdicts(spark):
    nothing = spark.createDataFrame([], DOCS)
    assert phrase_stripes.collocations(nothing).count() == 0
    assert text_divergence.judge_texts(nothing).count() == 0


def test_scores_beyond_64_bits_are_exact(spark):
    """2,000,000 times a count of a few billion is rounded down exactly."""
    a, parts = 9_223_372_036_854, 10**13 + 7
    row = spark.createDataFrame([(a, parts)], "a long, l long")
    exact = row.selectExpr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + 0)").first()[0]
    assert exact == 2_000_000 * a // parts


def plain_rules(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    runs = collections.Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_text_rules_equal_plain_counts_and_reject_foreign_text(spark):
    rng = random.Random(4)
    common, rare = ["the", "of", "and", "in"], [a + b for a in "bcdfg" for b in ("asta", "ent", "illo", "orn")]

    def sound(n):
        return "".join(rng.choice(common if rng.random() < 0.5 else rare) + rng.choice([" "] * 9 + [".\n"]) for _ in range(n))

    texts = [sound(rng.randint(60, 400)) for _ in range(120)]
    texts += [texts[0], None, "", " \v", "one two", sound(30) * 3, "a b c d e f g h " * 2, "x " * 9, "\n".join(["same line"] * 5), sound(20_000)]
    odd = [" | ".join(rng.choice(rare).upper() + "$$$" for _ in range(200)), "1234 5678 " + " ".join(str(rng.random()) for _ in range(90))]
    rows = [(i, t, None if i % 2 else "en", None, None, "x", 1) for i, t in enumerate(texts + odd)]
    got = {r.doc_id: r for r in text_divergence.judge_texts(spark.createDataFrame(rows, DOCS).repartition(3)).collect()}
    assert len(got) == len(rows)
    for i, text in enumerate(texts + odd):
        r, expected = got[i], plain_rules(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert r.kept == (not r.base_failed and i < len(texts))


def plain_repair(turns):
    """Cost and edits of the cheapest repair, by trying every edit at every turn."""
    following = {"": "u", "s": "u", "u": "a", "a": "u"}

    def inserted(ways):
        for _ in range(3):
            for last, (cost, edits) in list(ways.items()):
                new = cost + 5, edits + "I"
                ways[following[last]] = min(ways.get(following[last], new), new)
        return ways

    ways = inserted({"": (0, "")})
    for initial, must_go, truncated in turns:
        new = collections.defaultdict(list)
        for last, (cost, edits) in ways.items():
            new[last].append((cost + 2, edits + "D"))
            if not must_go:
                stays = cost + 5 * truncated
                if initial == following[last] or (initial == "s" and not last):
                    new[initial].append((stays, edits + "K"))
                new[following[last]].append((stays + 1, edits + "R"))
        ways = inserted({last: min(options) for last, options in new.items()})
    return min(ways[last] for last in ("", "a") if last in ways)


def test_repairs_are_the_cheapest():
    rng = random.Random(5)
    for _ in range(3000):
        roles, bad = rng.choice(["sua", "ua", "uax", "u", "x", "s"]), rng.choice([0, 0.2, 0.9])
        turns = [(rng.choice(roles), rng.random() < bad, rng.random() < 0.2) for _ in range(rng.randint(0, 14))]
        repair = turn_repair.Repair()
        edits = [edit for turn in turns for edit in repair.turn(*turn)] + list(repair.end())
        assert "".join(letter for letter, _ in edits) == plain_repair(turns)[1]
        kept = "".join(" sua"[state] for letter, state in edits if letter != "D")
        assert re.fullmatch("(s?(ua)+)?", kept)


@pytest.mark.parametrize("roles", ["ua", "x", "u", "s"])
@pytest.mark.parametrize("must_go", [True, False])
def test_long_conversations_need_little_memory(roles, must_go):
    repair = turn_repair.Repair()
    for i in range(20_000):
        repair.turn(roles[i % len(roles)], must_go, False)
        assert i % 1000 or repair.nodes < 8


def test_conversations_are_repaired_with_their_texts(spark):
    # Chat turns made up for the test, some of them damaged.
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hello!"),
        (2, None, "user", "Who?"), (2, 3, "user", "Me."), (2, 3, "user", "Me."), (2, 4, None, None),
        (3, 0, "system", "Be brief."), (3, 1, "user", "Go"), (3, 2, "assistant", "Gone."),
        (4, 0, "user", " "),
        (None, 5, "user", "So."),
    ]
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS)
    asked = turns.select("conv_id").where("conv_id is not null").union(spark.range(5, 6).toDF("conv_id"))
    got = {r.conv_id: r for r in jobs.audit_repairs(asked, turns).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[1])[1:8] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[1].repaired_sha256 == hashlib.sha256(b"user:Hello.\nassistant:Hello!").hexdigest()
    # Rows of the same number are ordered by role and text. The second "Me." goes, the first is given to the assistant.
    assert tuple(got[2])[1:8] == (0, 1, 1, 0, 3, 5, "KRDD")
    assert got[2].repaired_sha256 == hashlib.sha256(b"user:Who?\nassistant:Me.").hexdigest()
    # "Go" is cut off, so the system turn becomes the user's.
    assert tuple(got[3])[1:8] == (0, 0, 0, 1, 0, 3, "RDK")
    assert (got[4].cost, got[4].audit, got[4].repaired_sha256) == (2, "D", empty)
    assert tuple(got[5])[1:] == (0, 0, 0, 0, 0, 0, "", empty)
    edits = turn_repair.repair_conversations(turns)
    assert edits.where("conv_id is null").count() == 1
    assert turn_repair.repair_conversations(turns.limit(0)).count() == 0
    assert edits.where(F.col("edit") != "I").count() == len(rows)
