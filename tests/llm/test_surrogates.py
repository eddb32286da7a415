"""Surrogates for personal data. All people, numbers and secrets are made up."""

import re

from pyspark.sql import functions as F

from samples import documents, odd_documents, prose
from turnaround.llm import surrogates
from turnaround.llm.surrogates import NAMES, pseudonymized

PRIVATE = ["anna.berg@mail.example.com", "192.0.2.17", "+49 (555) 010-4477", "4111 1111 1111 1111", "4111111111111111", "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b",
           "Maria Lindqvist", "Thomas Okafor", "Ирина Петрова", "555-010-9944"]


def luhn(number: str) -> bool:
    digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_surrogates_keep_type_and_format(spark):
    docs = documents(spark, [f"before {p}, after" for p in PRIVATE] + [f"{PRIVATE[0]} and {PRIVATE[6]} and {PRIVATE[0]}", prose(1, 50)])
    rows = [r["text"] for r in pseudonymized(docs, "key").orderBy("doc_id").collect()]
    new = [re.fullmatch("before (.*), after", t)[1] for t in rows[: len(PRIVATE)]]
    assert not set(new) & set(PRIVATE) and len(set(new)) == len(PRIVATE)
    shape = lambda s: re.sub(r"[A-ZА-Я]", "A", re.sub(r"[a-zа-я]", "a", re.sub(r"\d", "0", s)))
    for old, made in zip(PRIVATE[2:5], new[2:5]):
        assert shape(old) == shape(made)
    assert luhn(new[3]) and luhn(new[4])
    assert all(0 < int(part) < 256 for part in new[1].split(".")) and re.fullmatch("[0-9a-f]{40}", new[5])
    assert re.fullmatch(r"[a-z]+\.[a-z]+@[a-z]+\.[a-z]+\.example", new[0])
    kinds = ["female_latin", "male_latin", "female_cyrillic"]
    assert all(made.split()[0] in NAMES[kind] for kind, made in zip(kinds, new[6:9]))
    assert rows[-2] == f"{new[0]} and {new[6]} and {new[0]}" and rows[-1] == prose(1, 50)  # one entity, one surrogate


def test_colliding_surrogates_are_drawn_again(spark, monkeypatch):
    drawn = surrogates._drawn
    # few different surrogates at first, so that many collide
    monkeypatch.setattr(surrogates, "_drawn", lambda key, turn, kind, entity: F.when(turn == 0, F.concat(F.lit("555-010-000"), F.crc32(entity) % 7)).otherwise(drawn(key, turn, kind, entity)))
    entities = spark.createDataFrame([(f"555-010-{i:04d}",) for i in range(60)], "entity string")
    rows = surrogates.surrogates(entities, "key").collect()
    assert len({r["surrogate"] for r in rows}) == len({r["entity"] for r in rows}) == 60
    assert not {r["surrogate"] for r in rows} & {r["entity"] for r in rows}


def test_keys_differ_and_odd_rows_stay(spark):
    docs = documents(spark, [f"call {PRIVATE[9]} now"])
    assert pseudonymized(docs, "one").first()["text"] != pseudonymized(docs, "two").first()["text"]
    odd = odd_documents(spark)
    found = pseudonymized(odd, "key")
    assert sorted(map(str, found.select("doc_id", "text").collect())) == sorted(map(str, odd.select("doc_id", "text").collect()))
    assert found.agg(F.sum("n_replaced")).first()[0] == 0 and pseudonymized(odd.limit(0), "key").count() == 0


def test_phone_numbers_in_all_groupings(spark):
    numbers = ["5551234567", "+15551234567", "030 1234567", "+49 30 12345678", "01 23 45 67 89", "+33 1 23 45 67 89"]
    rows = [r["text"] for r in pseudonymized(documents(spark, [f"call {n}, or write" for n in numbers]), "key").orderBy("doc_id").collect()]
    for old, text in zip(numbers, rows):
        assert old not in text and re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"call {old}, or write")


def test_names_by_context_and_later_mentions(spark):
    texts = ["Michael Smith came. Later Smith left, and Mr. Smith wrote.", "We met Fatima Khan there", "Dear Mr. Okonkwo, hello", "Hello Xiomara,\nthank you", "my name is Zubin Mehrotra and",
             "See you.\nKind regards,\nOttoline Brandt", "Dear Customer, the Smith is a made-up word here"]
    rows = pseudonymized(documents(spark, texts), "key").orderBy("doc_id").collect()
    new = [r["text"] for r in rows]
    first = re.fullmatch(r"\w+ (\w+) came\. Later (\w+) left, and Mr\. (\w+) wrote\.", new[0])
    assert first and len(set(first.groups())) == 1 and first[1] != "Smith"
    for text, names in zip(new[1:6], ["Fatima Khan", "Okonkwo", "Xiomara", "Zubin Mehrotra", "Ottoline Brandt"]):
        assert not any(name in text for name in names.split())
    assert new[2].startswith("Dear Mr. ") and new[6] == texts[6]
    assert [r["n_replaced"] for r in rows] == [3, 1, 1, 1, 1, 1, 0]


def test_short_names_that_the_corpus_is_full_of(spark):
    names = [f"{a}{b}" for a in "ABCDEFGHIJKLMNOPQRST" for b in "abcdefghijklmnopqrst"]
    addresses = [f"{a}@{b}.org" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstu"]
    rows = surrogates.surrogates(spark.createDataFrame([(e,) for e in names + addresses], "entity string"), "key").collect()
    made = {r["surrogate"] for r in rows}
    assert len(made) == len(rows) == 400 + len(addresses) and not made & {*names, *addresses}
    assert all(re.fullmatch("[A-Z][a-z]{1,9}", r["surrogate"]) for r in rows if r["type"] == "name")


def test_long_internet_addresses(spark):
    texts = ["from 2001:db8:85a3:0:0:8a2e:370:7334 to", "from fe80::1ff:fe23:4567:890a to", "at 12:30:45, std::dec or abc::def"]
    rows = [r["text"] for r in pseudonymized(documents(spark, texts), "key").orderBy("doc_id").collect()]
    for old, new in zip(texts[:2], rows):
        assert old != new and re.sub("[0-9a-f]", "0", old[5:-3]) == re.sub("[0-9a-f]", "0", new[5:-3])
    assert rows[2] == texts[2]
