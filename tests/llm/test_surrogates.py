"""Surrogates keep identity, form and the rest of the text. All persons and numbers are made up."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from seatrack.llm import surrogates
from seatrack.llm.surrogates import _luhn, assign_surrogates, find_entities, fitted, invent, surrogate_texts, with_surrogates

PERSONAL = [
    "Mail ann.lee@mail.example.com or ANN.LEE@MAIL.EXAMPLE.COM, call +1 (212) 555-0199.",
    "From 10.0.0.7 by Mr. John Smith; Mrs Smith paid with 4111 1111 1111 1111, or 4111111111111111.",
    "Г-жа Анна Иванова, Frau Weber und Herr Weber. Mr the end. Tel +1-212-555-0199",
    "Order 4111111111111112 of 2024-05-11, version 1.2.3.4.5, 999.1.1.1, a@b, 3.14159265358",
    None,
    "",
]


def test_entities():
    values = [[(k, v) for _, _, k, v in find_entities(t)] for t in PERSONAL]
    assert values[0] == [("email", "ann.lee@mail.example.com")] * 2 + [("phone", "2125550199")]
    assert values[1] == [("ip", "10.0.0.7"), ("male", "john"), ("family", "smith"), ("family", "smith")] + [("card", "4111111111111111")] * 2
    assert ("female", "анна") in values[2] and ("phone", "2125550199") in values[2]
    assert values[3:] == [[], [], []]


def test_names_without_title():
    found = lambda text: [(text[a:b], k) for a, b, k, _ in find_entities(text)]
    assert found("Mr John Smith called. Smith paid, and John's smith left.") == [("John", "male"), ("Smith", "family"), ("Smith", "family"), ("John", "male")]
    assert found("Then Mary A. Jones met Mr J. Brown; JONES won.") == [("Mary", "female"), ("Jones", "family"), ("Brown", "family"), ("JONES", "family")]
    assert found("New York and Machine Learning. John went.") == []


@pytest.mark.parametrize("number", ["212 555 0199", "020 7946 0018", "0171-234-5678", "2125550199", "(020) 7946 0018", "01 23 45 67 89", "1 212 555 0199"])
def test_national_numbers(number):
    assert [(k, v) for _, _, k, v in find_entities(f"Call {number}.")] == [("phone", re.sub(r"^\(?0|^1 |\D", "", number))]


def test_names_outside_the_list():
    found = lambda text: [text[a:b] for a, b, *_ in find_entities(text)]
    assert found("Yesterday Priyanka Chopra called; later Chopra left.") == ["Priyanka", "Chopra", "Chopra"]
    assert found("Dear Wanjiru Kamau, the Kamau-led team won.") == ["Wanjiru", "Kamau", "Kamau"]
    assert found("Virginia Beach called it off. New York said no. Machine Learning grows. The Deep Sea is wide.") == []


def test_precision_and_recall_on_sentences_with_and_without_persons():
    people = ["Tadeusz Nowak", "Nneka Obi", "Linda Park", "Yuki Mori", "Omar Haddad", "Zsofia Kiss"]
    frames = ["{} said no.", "We asked Dr. {} again.", "{}, 42, won.", "Then {} wrote to us.", "I saw {} there."]
    places = ["Long Beach", "Blue River", "Green Park", "Data Science", "Virginia Beach", "Open Source"]
    hits = sum(bool(find_entities(f.format(p))) for f in frames for p in people)
    false = sum(bool(find_entities(f.format(p))) for f in ("We went to {} by bus.", "I like {} a lot.", "{} is near.") for p in places)
    assert hits / (len(people) * len(frames)) > 0.8 and hits / (hits + false) > 0.95


def test_accounts_and_long_addresses():
    account, address = "GB82 WEST 1234 5698 7654 32", "2001:DB8:0:0::8a2e"
    kinds = [(k, v) for *_, k, v in find_entities(f"Pay {account} from {address} at 12:30:45, std::vector, GB83 WEST 1234 5698 7654 32.")]
    assert kinds[:2] == [("iban", "GB82WEST12345698765432"), ("ip6", "2001:db8::8a2e")]
    assert "iban" not in [k for k, _ in kinds[2:]] and "ip6" not in [k for k, _ in kinds[2:]]
    new = fitted(account, invent(b"k", "iban", "GB82WEST12345698765432"), "iban")
    assert re.fullmatch(r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d", new) and find_entities(new)[0][2] == "iban"
    assert find_entities(invent(b"k", "ip6", "2001:db8::8a2e"))[0][2] == "ip6"


def test_one_surrogate_in_every_role_and_spelling(spark):
    texts = ["Anna Miller called. Frau Anna left.", "Mr Miller: +1 212 555 0199, 212 555 0199 or (212) 555-0199.", "+44 20 7946 0018 is 020 7946 0018, not +33 20 7946 0018"]
    rows = with_surrogates(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "k").orderBy("id").collect()
    anna, miller, again = re.fullmatch(r"(\w+) (\w+) called\. Frau (\w+) left\.", rows[0].text).groups()
    assert anna == again != "Anna" and anna[-1] == "a" and rows[1].text.startswith(f"Mr {miller}: +1 ")
    numbers = [re.sub(r"\D", "", n) for n in re.split(", | or ", rows[1].text.split(": ")[1])]
    assert numbers[0] == "1" + numbers[1] and numbers[1] == numbers[2] != "2125550199"
    british, national, french = (re.sub(r"\D", "", n) for n in re.split(" is |, not ", rows[2].text))
    assert british[:2] == "44" and national == "0" + british[2:] and french == "33" + british[2:]


def test_no_surrogate_serves_two_kinds(spark):
    values = [(kind, f"{kind}{i}") for kind in ("female", "male", "family") for i in range(400)]
    rows = assign_surrogates(spark.createDataFrame(values, "kind string, value string"), "k").collect()
    assert len(rows) == 1200 == len({r.surrogate for r in rows})


def test_form_is_kept():
    key = b"k"
    assert _luhn(invent(key, "card", "4111111111111111")) == 0
    assert re.fullmatch(r"[a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com", invent(key, "email", "ann.42@mail3.example.com"))
    assert invent(key, "email", "a@x.org").split("@")[1] == invent(key, "email", "b@x.org").split("@")[1]
    assert invent(key, "female", "anna")[-1] == "a" != invent(key, "male", "john")[-1]
    assert re.fullmatch("[а-я]+", invent(key, "family", "иванова"))
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", fitted("+1 (212) 555-0199", invent(key, "phone", "2125550199"), "phone"))
    assert invent(key, "ip", "1.2.3.4") != invent(b"other", "ip", "1.2.3.4")


def test_collisions_are_drawn_again(spark, monkeypatch):
    values = [("ip", f"10.0.0.{i}") for i in range(60)]
    few = lambda key, kind, value, attempt: f"10.0.0.{(int(value.rsplit('.')[-1]) * 7 + attempt * 13) % 50 + 50}"
    monkeypatch.setattr(surrogates, "invent", few)
    rows = assign_surrogates(spark.createDataFrame(values[:30] * 2, "kind string, value string"), "k").collect()
    assert len(rows) == 30 == len({r.surrogate for r in rows})
    assert not {r.surrogate for r in rows} & {v for _, v in values[:30]}


def test_texts(spark):
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(PERSONAL * 2)], "text string, n_replaced int").withColumn("kind", F.lit(1))
    rows = with_surrogates(docs, "k").collect()
    assert len(rows) == 12
    texts = sorted({r.text for r in rows if r.n_replaced})
    assert len(texts) == 3 and not re.search("(?i)ann.lee|smith|john|weber|анна|4111 1111|555-0199", " ".join(texts))
    assert {r.text for r in rows if not r.n_replaced} == set(PERSONAL[3:])
    mail = next(t for t in texts if t.startswith("Mail"))
    first, second = re.findall(r"\S+@[^\s,]+", mail)
    assert first.upper() == second
    assert with_surrogates(docs.limit(0), "k").count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_documents(spark, folder, request):
    path = request.getfixturevalue(folder)
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    rows = surrogate_texts(spark, path).collect()
    assert len(rows) == len(before) and any(r.n_replaced for r in rows)
    for r in rows:
        found = find_entities(before[r.doc_id])
        assert r.n_replaced == len(found)
        assert found or r.text == before[r.doc_id]
        assert all(before[r.doc_id][a:b] not in r.text for a, b, *_ in found)
