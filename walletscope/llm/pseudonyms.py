"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates are replaced only if they are valid: cards by their check digit, bank accounts by
their remainder, addresses by their range, dates by the calendar. A keyed Feistel network permutes
the values of each format, so a pseudonym has the format and the validity of its value, two values
never share one, and a value has the same one in every document, however its digits are grouped. All of it is column expressions.
"""

from __future__ import annotations

import secrets
import unicodedata
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.llm.common import read_table

#: Session setting with the secret that the pseudonyms depend on.
KEY_SETTING = "spark.walletscope.pseudonymKey"
ROUNDS = 8
#: Dates are permuted among this many days from the first one on, a square number.
FIRST_DAY, DAY_ROOT = "1900-01-01", 270
#: The same for the dates of these years with a day of month above 12.
LATE_ROOT = 210

# Forms of personal data, tried in this order at each place of a text.
# Scripts without spaces between words: a name in another script begins where they end.
UNSPACED = "".join(rf"\p{{Is{name}}}" for name in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
SPACED = rf"\w[\p{{L}}\p{{M}}\p{{N}}&&[^{UNSPACED}]]"
EMAIL = (rf"(?:(?<![{SPACED}.+-])[{SPACED}.+-]++|(?=[{UNSPACED}])(?<![{UNSPACED}{SPACED}.+-])[{UNSPACED}_.+-]++)"
         rf"@(?=[{UNSPACED}{SPACED}-]++\.[{UNSPACED}{SPACED}-])(?:[{SPACED}-]++(?:\.[{SPACED}-]++)*+)?+")
HEX_KEY = r"(?<!\w)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?!\w)"
DATE = r"(?<![\w.])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?!\w)"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
SOCIAL = r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])"
#: Phone numbers end with the digit groups of their country, others before a value of another form.
COUNTRY_DIGITS = {8: "4[57]|65", 9: "27|3[134]|351|4[18]|61", 10: "[17]|44|52|9[0-2]"}
USUAL_CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
PHONE = (r"(?<![\w+])\+(?:(?:\d{1,3} ?\(\d{3}\) ?\d{3}[ -]?\d{4}|"
         + "|".join(rf"(?:{codes})(?:[ ()-]{{0,3}}\d){{{n}}}" for n, codes in COUNTRY_DIGITS.items()) + r")(?!-?\w)"
         + "".join(rf"|\d(?:(?! (?:{'|'.join(others)}))[\d ()-]){{7,20}}\d(?!\w)" for others in (
             (EMAIL, HEX_KEY, DATE, ADDRESS, SOCIAL, USUAL_CARD), (EMAIL, HEX_KEY, DATE, ADDRESS))) + ")")
CARD = r"\d(?:[ -]?\d){12,18}"
ACCOUNT = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]){11,30}"
#: Countries by the length of their bank account numbers.
ACCOUNT_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
USUAL = "|".join((USUAL_CARD, *(rf"(?:{codes})\d\d(?: ?[A-Z0-9]){{{n - 4}}}" for n, codes in ACCOUNT_COUNTRIES.items())))
#: Groups of digits and capitals up to a value of another form: where cards and accounts in them end, only the checks tell.
RUN = (r"(?<!\w)(?=(?<!-)\d(?:[ -]?\d){12}|[A-Z]{2}\d\d(?: ?[A-Z0-9]){11})[A-Z0-9]++(?!\w)"
       rf"(?:[ -](?!{'|'.join((EMAIL, HEX_KEY, DATE, ADDRESS, SOCIAL))})[A-Z0-9]++(?!\w))*+")
FORMS = "|".join((EMAIL, HEX_KEY, DATE, ADDRESS, PHONE, SOCIAL, RUN))
#: Most groups of one value, and groups of a run put together at a time.
MOST_GROUPS, CHUNK_GROUPS = 34, 1_000


def _alphabets() -> list[str]:
    """Letters and digits beyond ASCII, up to U+FFFF, that may stand for each other: of one kind and code page."""
    found = defaultdict(str)
    for code in range(128, 65_536):
        kind = unicodedata.category(chr(code))
        if kind[0] in "LN":
            found[kind, code >> 8] += chr(code)
    return list(found.values())


ALPHABETS = " ".join(_alphabets())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _noise(key: Column, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("\n", key, turn.cast("string"), half.cast("string")), 256)


def permute_text(value: Column, key: Column, letters: int = 26, all_scripts: bool = False) -> Column:
    """Permute the digits and the first ``letters`` letters of texts of two or more characters.

    Each character moves within its kind, and everything else stays in its place. With ``all_scripts``,
    letters and digits beyond ASCII move within their alphabet.
    """
    def other(c: Column, step: Column) -> Column:
        own = F.filter(F.split(F.lit(ALPHABETS), " "), lambda letters: letters.contains(c))
        return _let(F.coalesce(F.get(own, F.lit(0)), c), lambda letters: F.substring(
            letters, (F.position(c, letters) - 1 + step) % F.length(letters) + 1, F.lit(1)))

    def moved(text: Column, noise: Column) -> Column:
        def one(i: Column) -> Column:
            c = F.substring(text, i, F.lit(1))
            code = F.ascii(c)
            step = F.conv(F.substring(noise, 2 * F.pmod(i - 1, F.lit(32)) + 1, F.lit(2)), 16, 10).cast("int")
            turn = lambda first, size: F.char((code - first + step) % size + first)
            out = (F.when(code.between(48, 57), turn(48, 10)).when(code.between(97, 96 + letters), turn(97, letters))
                   .when(code.between(65, 64 + letters), turn(65, letters)))
            return (out.when(code > 127, other(c, step)) if all_scripts else out).otherwise(c)
        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), one), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substring(value, F.lit(1), middle).alias("a"),
                     F.substring(value, middle + 1, F.length(value)).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, turn: F.struct(
        s["b"].alias("a"), moved(s["a"], _noise(key, turn, s["b"])).alias("b")),
        lambda s: F.concat(s["a"], s["b"]))


def permute_number(value: Column, key: Column, root: int) -> Column:
    """Permute the whole numbers from 0 to ``root`` squared less one."""
    start = F.struct(F.floor(value / root).cast("long").alias("a"), (value % root).cast("long").alias("b"))
    draw = lambda turn, half: F.conv(F.substring(_noise(key, turn, half), 1, 12), 16, 10).cast("long")
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, lambda s, turn: F.struct(
        s["b"].alias("a"), ((s["a"] + draw(turn, s["b"])) % root).alias("b")),
        lambda s: s["a"] * root + s["b"])


def luhn_remainder(digits: Column) -> Column:
    """Weighted digit sum modulo 10, 0 for a valid card number."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        twice = digit * 2
        return (total + F.when(i % 2 == 1, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))) % 10
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def account_remainder(account: Column) -> Column:
    """Remainder modulo 97 of a bank account number, 1 for a valid one."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(total: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 58, total * 10 + code - 48).otherwise(total * 100 + code - 55) % 97
    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add)


def _bare(value: Column) -> Column:
    """A number without its separators, so that all its spellings are one value."""
    return F.regexp_replace(value, "[ ()-]", "")


def _spelled(value: Column, bare: Column) -> Column:
    """The bare number with the separators of ``value`` at their places."""
    def one(i: Column) -> Column:
        c = F.substring(value, i, F.lit(1))
        return F.when(c.rlike("[ ()-]"), c).otherwise(
            F.substring(bare, F.length(_bare(F.substring(value, F.lit(1), i))), F.lit(1)))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), one), "")


def _card(value: Column, key: Column) -> Column:
    payload = _let(_bare(value), lambda bare: permute_text(F.substring(bare, F.lit(1), F.length(bare) - 1), key))
    return _let(_let(payload, lambda body: F.concat(
        body, ((10 - luhn_remainder(F.concat(body, F.lit("0")))) % 10).cast("string"))), lambda bare: _spelled(value, bare))


def _account(value: Column, key: Column) -> Column:
    country = F.substring(value, 1, 2)
    rest = _let(_bare(value), lambda bare: permute_text(F.substring(bare, F.lit(5), F.length(bare)), key))
    return _let(_let(rest, lambda body: F.concat(country, F.lpad(
        (98 - account_remainder(F.concat(country, F.lit("00"), body))).cast("string"), 2, "0"), body)),
        lambda bare: _spelled(value, bare))


def _phone(value: Column, key: Column) -> Column:
    bare = _let(_bare(value), lambda bare: F.concat(F.substring(bare, 1, 2), permute_text(
        F.substring(bare, F.lit(3), F.length(bare)), key)))
    return _let(bare, lambda bare: _spelled(value, bare))


def _run(value: Column, key: Column) -> Column:
    """A match of ``RUN`` with pseudonyms for its valid cards and accounts.

    Values in their usual groups come first, then the longest valid ones in any groups.
    """
    valid = lambda v: (F.when(v.rlike(f"^{CARD}$"), luhn_remainder(_bare(v)) == 0)
                       .when(v.rlike(f"^{ACCOUNT}$"), account_remainder(_bare(v)) == 1).otherwise(False))
    joined = lambda groups, i, n: F.regexp_replace(F.array_join(F.slice(groups, i, n), ""), "[ -]$", "")

    def first(groups: Column, i: Column, fits: Callable[[Column, Column], Column]) -> Column:
        """Number of groups of the first value that fits among those starting at group ``i``, or 0."""
        lengths = F.sequence(F.least(F.lit(MOST_GROUPS), F.size(groups) - i + 1), F.lit(1))
        starts = F.element_at(groups, i).rlike(r"^[A-Z]{2}\d\d") | (F.element_at(groups, i).rlike(r"^\d") & (
            (i == 1) | ~F.element_at(groups, F.greatest(i - 1, F.lit(1))).endswith("-")))
        found = F.filter(lengths, lambda n: _let(joined(groups, i, n), lambda v: fits(v, n)))
        return F.when(starts, F.coalesce(F.get(found, F.lit(0)), F.lit(0))).otherwise(0)

    def replaced(groups: Column, sizes: Column) -> Column:
        def add(done: Column, i: Column) -> Column:
            n = F.element_at(sizes, i)
            name = _let(joined(groups, i, n), lambda v: F.when(v.rlike("^[A-Z]"), _account(v, key)).otherwise(_card(v, key)))
            gap = F.regexp_extract(F.element_at(groups, i + n - 1), "[ -]$", 0)
            return (F.when(i < done["next"], done)
                    .when(n > 0, F.struct((i + n).alias("next"), F.concat(done["text"], name, gap).alias("text")))
                    .otherwise(F.struct((i + 1).alias("next"), F.concat(done["text"], F.element_at(groups, i)).alias("text"))))

        def chunk(done: Column, start: Column) -> Column:
            places = F.sequence(start, F.least(start + CHUNK_GROUPS - 1, F.size(groups)))
            return _let(F.aggregate(places, F.struct(done["next"].alias("next"), F.lit("").alias("text")), add),
                        lambda part: F.struct(part["next"].alias("next"),
                                              F.concat(done["texts"], F.array(part["text"])).alias("texts")))
        return F.aggregate(F.sequence(F.lit(1), F.size(groups), F.lit(CHUNK_GROUPS)),
                           F.struct(F.lit(1).alias("next"), F.array().cast("array<string>").alias("texts")),
                           chunk, lambda done: F.array_join(done["texts"], ""))

    def resolved(groups: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(groups))
        usual = F.transform(places, lambda i: first(groups, i, lambda v, n: v.rlike(f"^(?:{USUAL})$") & valid(v)))
        free = lambda sizes, i, n: ~F.exists(F.slice(sizes, i + 1, n - 1), lambda size: size > 0)
        return _let(usual, lambda sizes: _let(F.transform(places, lambda i: F.when(
            F.element_at(sizes, i) > 0, F.element_at(sizes, i)).otherwise(
                first(groups, i, lambda v, n: valid(v) & free(sizes, i, n)))), lambda all_sizes: replaced(groups, all_sizes)))

    return _let(F.regexp_extract_all(value, F.lit("[A-Z0-9]+[ -]?"), F.lit(0)), resolved)


def _address(value: Column, key: Column) -> Column:
    parts = F.split(value, r"\.").cast("array<long>")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda n, part: n * 256 + part)
    shown = lambda n: F.concat_ws(".", *[(F.shiftright(n, 8 * i) % 256).cast("string") for i in (3, 2, 1, 0)])
    return F.when(F.forall(parts, lambda p: p < 256),
                  F.transform(F.array(permute_number(number, key, 65_536)), shown)[0]).otherwise(value)


def _late_day_rank(day: Column) -> Column:
    """Number of dates with a day of month above 12 from ``FIRST_DAY`` to before ``day``, itself such a date."""
    first = F.lit(FIRST_DAY).cast("date")
    months = (F.year(day) - F.year(first)) * 12 + F.month(day) - F.month(first)
    return F.datediff(day, first) - 12 * (months + 1)


def _late_day(rank: Column) -> Column:
    """The date with a day of month above 12 that has this rank."""
    first = F.lit(FIRST_DAY).cast("date")
    guess = F.floor(rank * 12 / (365.2425 - 144)).cast("int")  # late days of a month on average
    starts = F.transform(F.array(guess + 1, guess, guess - 1), lambda m: F.date_add(F.add_months(first, m), 12))
    month = F.filter(starts, lambda start: _late_day_rank(start) <= rank)[0]
    return _let(month, lambda start: F.date_add(start, (rank - _late_day_rank(start)).cast("int")))


def _date(value: Column, key: Column) -> Column:
    """A date with its pseudonym, in the same form.

    With slashes, a date counts as month first if it can be, and keeps being one. Dates that can only be day first
    are permuted among themselves, so different dates never meet in one written form.
    """
    first = F.lit(FIRST_DAY).cast("date")
    out = value
    read = lambda pattern: F.try_to_timestamp(value, F.lit(pattern)).cast("date")
    late = _let(read("dd/MM/yyyy"), lambda day: F.when(
        (day >= first) & (F.dayofmonth(day) > 12), _let(_late_day_rank(day), lambda rank: F.when(
            rank < LATE_ROOT ** 2, F.date_format(_let(permute_number(rank, key, LATE_ROOT), _late_day), "dd/MM/yyyy")))))
    out = F.when(value.rlike(r"^\d\d/"), F.coalesce(late, out)).otherwise(out)
    for form, pattern in ((r"^\d\d/", "MM/dd/yyyy"), (r"^\d\d\.", "dd.MM.yyyy"), (r"^\d{4}-", "yyyy-MM-dd")):
        day = F.datediff(read(pattern), first)
        moved = F.date_add(first, permute_number(day, key, DAY_ROOT).cast("int"))
        out = F.when(value.rlike(form) & day.between(0, DAY_ROOT ** 2 - 1),
                     F.date_format(moved, pattern)).otherwise(out)
    return out


def pseudonym(value: Column, key: Column) -> Column:
    """One match of ``FORMS`` with its pseudonym; a value that is not valid stays as it is."""
    whole = lambda form: value.rlike(f"^(?:{form})$")
    domain = F.substring_index(value, "@", -1)
    name = F.substring_index(value, "@", 1)
    return (F.when(value.contains("@"), F.concat(
                F.when(F.length(name) > 1, permute_text(name, key, all_scripts=True)).otherwise(
                    F.substring(permute_text(F.concat(name, F.lit("0")), key, all_scripts=True), 1, 1)), F.lit("@"), domain))
            .when(whole(HEX_KEY), permute_text(value, key, letters=6))
            .when(whole(DATE), _date(value, key))
            .when(whole(ADDRESS), _address(value, key))
            .when(value.startswith("+"), _phone(value, key))
            .when(whole(SOCIAL), permute_text(value, key))
            .otherwise(_run(value, key)))


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text",
                 length_column: str | None = None) -> DataFrame:
    """``docs`` with pseudonyms for the personal data in ``text_column``; other columns stay.

    ``length_column``, if named, gets the new length of texts that changed. Null and empty texts
    stay as they are, as do numbers that fail their check.
    """
    text, secret = F.col(text_column), F.lit(key)
    found = F.regexp_extract_all(text, F.lit(FORMS), F.lit(0))
    names = F.concat(F.transform(found, lambda v: pseudonym(v, secret)), F.array(F.lit("")))
    fresh = F.array_join(F.zip_with(F.split(text, FORMS, -1), names, lambda gap, name: F.concat(gap, name)), "")
    out = docs.withColumn(text_column, F.when(text.rlike("[0-9@]"), fresh).otherwise(text))
    if length_column:
        out = out.withColumn(length_column, F.when(text.rlike("[0-9@]"), F.length(text)).otherwise(F.col(length_column)))
    return out


def session_key(spark: SparkSession) -> str:
    """The secret of the session's settings; without one, a new random one.

    Pseudonyms under a random key link values within one run and cannot be traced back, but differ in the next run.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data.

    A trial that gives the same texts in every run: without a key of the session, it uses one that is no secret.
    """
    docs = read_table(spark, tables_dir, "documents")
    return pseudonymize(docs, spark.conf.get(KEY_SETTING, "trial"), length_column="n_chars").select("doc_id", "text", "n_chars")
