import random
import re
import time

from memberlens.llm.personal_data import KINDS, find_spans, redact, span_text

SLOW = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def slow_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(SLOW.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")) or (
                kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)) or kind == "phone" and 9 <= len(digits) <= 15:
                found.append((m.start(), order, m.end()))
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(found))


def test_fixed_patterns_equal_the_definition(spark):
    # Made-up identifiers and noise.
    rng = random.Random(4)
    bits = ["a.b@c.de", "x@y", "@z.com", "1.2.3.4", "999.1.1.1", "1.2.3.4.5.6.7.8", "4539 1488 0343 6467", "4539148803436467", "0" * 14,
            "+49 (30) 1234-5678", "+1", "é", "🙂", " ", "-", ".", "+", "12", "\n", "word", "007.08.9.1", "@", "%", "|"]
    texts = ["".join(rng.choices(bits, k=rng.randrange(14))) for _ in range(1500)]
    texts += [None, "", "1" * 20000, "a" * 50000, "a@b." * 3000, "+1 " * 3000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in find_spans(df).select("doc_id", span_text("base").alias("found")).collect():
        assert r.found == slow_spans(texts[r.doc_id]), texts[r.doc_id][:200]


def test_words_before_seeds_give_away_other_identifiers(spark):
    # Made-up cards: the last has a wrong check digit, so that only its context tells what it is.
    cards = ["4539148803436467", "4716059980713349", "4485275742308327", "4929722653797141", "4556737586899855"]
    cards = [c for c in cards if luhn(c)] + [c for c in map(str, range(4000000000000000, 4000000000000100)) if luhn(c)]
    rows = [(i, f"He paid by card no {c} today", "x") for i, c in enumerate(cards)]
    rows += [(900, "Paid by card no 4539148803436460.", None), (901, "In room 4539148803436460 or 4539148803436461", "x"), (902, None, None), (902, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: (r.b, r.s) for r in find_spans(df).select("doc_id", span_text("base").alias("b"), span_text("spans").alias("s")).collect()}
    assert got[0] == ("card:19:35",) * 2
    assert got[900] == ("", "card:16:32")
    assert got[902] == ("", "")
    clean = redact(df)
    assert clean.columns == df.columns and clean.count() == len(rows)
    assert {r.text for r in clean.filter("doc_id < 900").collect()} == {"He paid by card no <CARD> today"}
    assert [r.text for r in clean.filter("doc_id >= 900 AND doc_id < 902").orderBy("doc_id").collect()][0] == "Paid by card no <CARD>."
    assert find_spans(df.limit(0)).collect() == []


def test_identifiers_are_found_over_long_chains(spark):
    # Made-up numbers: behind each word, seven in ten stand behind the word before it too.
    numbers = range(4000000000000000, 4000000000003000)
    known, other = [n for n in numbers if luhn(str(n))][:140], iter([n for n in numbers if not luhn(str(n))])
    rows = []
    for word, fresh in [("alpha", 60), ("beta", 25), ("gamma", 10), ("delta", 4), ("epsilon", 1)]:
        new = [next(other) for _ in range(fresh)]
        rows += [f"memo {word} {n}" for n in known + new]
        known = new
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    assert find_spans(df).filter("size(spans) = 0").count() == 0


def test_overlapping_spans_are_redacted_to_their_ends(spark):
    # Made-up address and card number; the card's match starts at the address's last digit.
    df = spark.createDataFrame([(1, "From 10.0.0.0 4111111111111111 on")], "doc_id long, text string")
    assert redact(df).first().text == "From <IP><CARD> on"
    clash = df.selectExpr("*", "1 AS _key", "'x' AS _spans", "2 AS __key")
    assert redact(clash).first() == (1, "From <IP><CARD> on", 1, "x", 2)


def test_time_for_many_matches_in_one_text(spark):
    # Made-up log lines: numbers without a meaning, and addresses with a span each.
    numbers = " ".join(map(str, range(100_000, 300_000)))
    addresses = " ".join(f"10.{i // 250 % 250}.{i % 250}.7" for i in range(40_000))
    df = spark.createDataFrame([(1, numbers), (2, addresses)], "doc_id long, text string")
    began = time.time()
    got = {r.doc_id: r.found for r in find_spans(df).select("doc_id", span_text("base").alias("found")).collect()}
    clean = {r.doc_id: r.text for r in redact(df).collect()}
    assert time.time() - began < 60
    assert got == {1: slow_spans(numbers), 2: slow_spans(addresses)}
    assert clean == {1: numbers, 2: " ".join(["<IP>"] * 40_000)}
