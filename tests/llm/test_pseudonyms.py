import re

from pyspark.sql import functions as F

from walletscope.llm import pseudonyms as P

# Values made up for these tests.
VALUES = ["ana.34@mail7.example.com", "4532015112830366", "4532 0151 1283 0366", "97.51.17.173", "+1 (017) 555-7713",
          "2019-02-28", "28.02.2019", "02/28/2019", "28/02/2019", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32",
          "123-45-6789", "04dbebab91ab85687d33eeaaf9ac699e1188f962"]
PLAIN = ["4532015112830367", "2019-02-30", "300.1.1.1", "version 3.", "CC BY-NC 4.0", "1.2.3.4.5", "12", "DE88370400440532013000",
         "costs 1234567 or 12,5", "a@b", "", None]


def luhn(text):
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_values_keep_their_format_and_others_stay(spark):
    texts = [f"Ça {v}, and\n({v})." for v in VALUES] + PLAIN
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in P.pseudonymize(docs, "k").collect()}
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", t)))
    for i, value in enumerate(VALUES):
        first, second = re.fullmatch(r"(?s)Ça (.*), and\n\((.*)\)\.", out[i]).groups()
        assert first == second != value, value
        if i != 3 and i != 12:
            assert shape(first) == shape(value)
    assert luhn(re.sub(r"Ça |, and.*", "", out[1].split("\n")[0])) and luhn(out[2].split(", and")[0])
    assert all(int(p) < 256 for p in out[3][3:].split(",")[0].split("."))
    assert re.match("Ça [0-9a-f]{40},", out[12])
    assert [out[len(VALUES) + i] for i in range(len(PLAIN))] == PLAIN
    assert P.pseudonymize(docs.limit(0), "k").count() == 0
    assert out != {r.doc_id: r.text for r in P.pseudonymize(docs, "other").collect()}


def alone_and_paired(spark, values):
    """Pseudonym of each value alone, and texts of each pair with what they should become."""
    pairs = [(a, b) for a in values for b in values]
    docs = spark.createDataFrame([(t,) for t in [*values, *map(" ".join, pairs)]], "text string").coalesce(1)
    out = [r.text for r in P.pseudonymize(docs, "k").collect()]
    alone = dict(zip(values, out))
    return alone, [(" ".join(p), got, f"{alone[p[0]]} {alone[p[1]]}") for p, got in zip(pairs, out[len(values):])]


def test_phone_numbers_end_before_the_next_value(spark):
    # Numbers made up for this test.
    phones = ["+1 (826) 555-4081", "+1 826 555 4081", "+44 20 7946 0958", "+33 1 23 45 67 89", "+49 30 901820"]
    alone, pairs = alone_and_paired(spark, phones + VALUES)
    assert all(alone[p] != p for p in phones)
    assert [x for x in pairs if x[0].startswith("+") and x[1] != x[2]] == []
    rest = [(p, n) for p in phones[:4] for n in ("190", "7", "2024 12")]
    docs = spark.createDataFrame([(f"{p} {n}",) for p, n in rest], "text string").coalesce(1)
    assert [r.text for r in P.pseudonymize(docs, "k").collect()] == [f"{alone[p]} {n}" for p, n in rest]


def test_cards_and_accounts_end_where_their_checks_hold(spark):
    # Numbers made up for this test.
    cards = ["4532015112830366", "4532 0151 1283 0366", "4532-0151-1283-0366", "3782 822463 10005", "45 3201 5112 830366"]
    alone, pairs = alone_and_paired(spark, cards + VALUES)
    assert all(alone[c] != c and luhn(alone[c]) for c in cards)
    assert [x for x in pairs if x[1] != x[2]] == []
    forms = ["{} 123", "123 {}", "{} EUR 500", "AB12 {}", "DE88370400440532013000 {} 7", "4532015112830367 {}",
             "1 22 333 " * 700 + "{} 5"]
    values = [cards[0], cards[1], "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"]
    docs = spark.createDataFrame([(f.format(v),) for f in forms for v in values], "text string").coalesce(1)
    out = [r.text for r in P.pseudonymize(docs, "k").collect()]
    want = [(f, v) for f in forms for v in values]
    # some of the many numbers of the last form pass the check by chance
    assert [w for w, got in zip(want, out) if w[0] != forms[-1] and got != w[0].format(alone[w[1]])] == []
    assert all(got.endswith(f" {alone[v]} 5") for got, v in zip(out[-len(values):], values))


def test_mail_addresses_in_any_script(spark):
    # Addresses made up for this test.
    mails = ["ana@müller.example", "muñoz.34@mail7.example", "žş@mail.example", "ü@mail.example", "иван@почта.example",
             "用户@例子.example", "ana@例子1.example"]
    texts = [*mails, "请联系ana@mail.example和4532015112830366", "ana@mail.example", "4532015112830366"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    *out, joined, mail, card = [r.text for r in P.pseudonymize(docs, "k").collect()]
    for old, new in zip(mails, out):
        (name, domain), (fresh, same) = old.split("@"), new.split("@")
        assert domain == same and len(name) == len(fresh) and name != fresh, new
        assert all(a.isalpha() == b.isalpha() and a.islower() == b.islower() for a, b in zip(name, fresh)), new
    assert joined == f"请联系{mail}和{card}"


def test_permutations_are_one_to_one(spark):
    days = spark.range(0, 270 * 270, 9).select(P.permute_number(F.col("id"), F.lit("k"), 270).alias("p"))
    assert days.distinct().count() == 8100 and days.where("p < 0 or p >= 72900").count() == 0
    names = spark.range(1000).select(P.permute_text(F.format_string("%03d", "id"), F.lit("k")).alias("p"))
    assert names.distinct().count() == 1000


def test_spellings_of_a_number_share_its_pseudonym(spark):
    # Numbers made up for this test.
    spellings = [["4532015112830366", "4532 0151 1283 0366", "4532-0151-1283-0366", "45 3201 5112 830366"],
                 ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
                 ["+1 (826) 555-4081", "+1 826 555 4081", "+18265554081", "+1 826-555-4081"]]
    docs = spark.createDataFrame([(v,) for values in spellings for v in values], "text string").coalesce(1)
    out = iter([r.text for r in P.pseudonymize(docs, "k").collect()])
    for values in spellings:
        fresh = [next(out) for _ in values]
        assert [re.sub(r"\w", "0", f) for f in fresh] == [re.sub(r"\w", "0", v) for v in values]
        assert len({re.sub("[ ()-]", "", f) for f in fresh}) == 1 and fresh[0] != values[0]


def test_different_dates_with_slashes_stay_different(spark):
    days = spark.range(0, 80_000).select(F.expr("date_add(date'1899-01-01', int(id))").alias("day"))
    texts = days.select(F.explode(F.array(F.date_format("day", "dd/MM/yyyy"), F.date_format("day", "MM/dd/yyyy"))).alias("text"))
    texts = texts.distinct()
    found = P.pseudonymize(texts.withColumn("old", F.col("text")), "k").cache()
    assert found.select("text").distinct().count() == found.count() == texts.count()
    assert found.where("text != old").count() > 0.9 * found.count()


def test_runs_without_a_key_share_no_pseudonyms(spark):
    assert P.session_key(spark) != P.session_key(spark)
