"""Personal data in many forms. All of it is made up for the tests."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import functions as F

from celltraffic.llm.surrogates import replace_personal_data
from celltraffic.session import checkpoint_root


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in replace_personal_data(docs, "secret").orderBy("doc_id").collect()]


def test_surnames_follow_their_person(spark):
    new, other, short = replaced(spark, ["John Smith came late. Smith said sorry. Mr. Smith left; Smithson and blacksmith Smith's stayed.",
                                         "Jane Miller met Dr. Kevin Brown and Priya Sharma. Dr. Brown spoke.", "Mr. Smith left"])
    name = re.match(r"\w+ (\w+) came late", new).group(1)
    assert new.endswith(f"came late. {name} said sorry. Mr. {name} left; Smithson and blacksmith {name}'s stayed.") and name != "Smith"
    assert re.fullmatch(r"\w+ \w+ met Dr\. \w+ (\w+) and \w+ \w+\. Dr\. \1 spoke\.", other)
    assert not re.search("Miller|Kevin|Brown|Priya|Sharma", other) and re.fullmatch(r"Mr\. (?!Smith)\w+ left", short)


def test_numbers_of_all_forms(spark):
    texts = ["(203) 555-0147", "+1 203 555 0147", "203-555-0147", "020 7946 0958", "3782 822463 10005", "2001:db8::ff00:42:8329", "fe80::1",
             "2001:0db8:0000:0000:0000:ff00:0042:8329", "GB82 WEST 1234 5698 7654 32", "4111 1111 1111 1111"]
    new = replaced(spark, texts)
    for old, found in zip(texts, new):
        assert old != found and re.sub(r"[\dA-Fa-f]", "0", old) == re.sub(r"[\dA-Fa-f]", "0", found) or old.startswith("GB")
    assert len({re.sub(r"\D", "", x)[-10:] for x in new[:3]}) == 1
    assert new[3].startswith("0") and re.fullmatch(r"GB\d\d [A-Z]{4} \d{4} \d{4} \d{4} \d\d", new[8]) and new[8] != texts[8]
    cards = spark.createDataFrame([(re.sub(r"\D", "", new[i]),) for i in (4, 9)], "card string")
    assert cards.where(F.call_function("luhn_check", F.col("card"))).count() == 2


def test_other_numbers_stay(spark):
    texts = ["1749000000123 bytes at 12:30:45", "std::vector and a::b", "4111 1111 1111 1112", "from 1990 to 2000, 1.2.3", "Smith", "", None]
    assert replaced(spark, texts) == texts


def test_no_original_stays_on_disk(spark):
    # Many names in one format make some collide, so that exceptions are stored as well.
    replaced(spark, [f"Mr Zyxwv{a}{b}{c}" for a in "aeiou" for b in "lmnrst" for c in "aeiou"] + ["zyxwv@mail.example.org", "Zoë Zyxwv"])
    files = [p for p in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*.parquet")]
    assert files and not any(b"yxwv" in p.read_bytes() for p in files)
