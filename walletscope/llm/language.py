"""Language identification by compression.

Text in a language compresses best with a dictionary of that language. Each language gets a raw
content dictionary for zstandard; a text belongs to the language that encodes it in fewest bytes,
and is rejected when the runner-up comes too close.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscope.llm.common import read_table
from walletscope.llm.quality import held_out

#: Documents per language that a dictionary is made of, on average, and characters from each.
SAMPLE_DOCS, SAMPLE_CHARS = 100, 1_000
#: Bytes of a dictionary at most, and bytes encoded at a time.
DICTIONARY_BYTES, BLOCK_BYTES = 65_536, 4_096
#: Share of bytes by which the best language must beat the second.
LEAST_MARGIN = 0.02
UNKNOWN = "und"

NOT_LETTERS = re.compile(r"[\W\d_]+")


def plain_words(text: str | None) -> bytes:
    """Lower-case words of a text between single spaces, in UTF-8; empty without any letter."""
    if not any(map(str.isalpha, text or "")):
        return b""  # numerals such as ½ or Ⅷ are no words
    return NOT_LETTERS.sub(" ", (text or "").lower()).strip().encode("utf-8", "replace")


def learn_dictionaries(docs: DataFrame, learn_from: Column | None = None,
                       id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang") -> dict[str, bytes]:
    """A dictionary per language, from passages of about ``SAMPLE_DOCS`` documents each.

    The documents are those with the smallest hashes of id and text; each gives the passage in its
    middle, and repeated passages count once. Rows without language or text teach nothing.
    """
    usable = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("body"),
                         F.col(lang_column).alias("name"),
                         F.lit(True).alias("taught") if learn_from is None
                         else learn_from.alias("taught"))
    usable = usable.where("taught and name is not null and body is not null")
    counts = {r["name"]: r["count"] for r in usable.groupBy("name").count().collect()}
    if not counts:
        return {}
    scale = 1 << 40
    bounds = F.create_map(*[F.lit(x) for name, n in counts.items()
                            for x in (name, scale * SAMPLE_DOCS // n)])
    start = F.greatest(F.lit(1), F.floor(F.length("body") / 2) - SAMPLE_CHARS // 2).cast("int")
    draw = F.pmod(F.xxhash64("key", F.lit("passage")), F.lit(scale))
    passages = (usable.where(draw < bounds[F.col("name")])
                .select("name", draw.alias("draw"),
                        F.substring(F.col("body"), start, F.lit(SAMPLE_CHARS)).alias("passage"))
                .toPandas().sort_values(["name", "draw", "passage"]))
    passages["passage"] = passages["passage"].map(plain_words)
    out = {}
    for name, rows in passages.drop_duplicates(["name", "passage"]).groupby("name"):
        out[name] = b" ".join(rows["passage"])[:DICTIONARY_BYTES]
    return {name: text for name, text in sorted(out.items()) if len(text) >= 8}


@lru_cache(maxsize=2)
def _encoders(dictionaries: tuple[tuple[str, bytes], ...]) -> list:
    out = []
    for name, content in dictionaries:
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=3)
        out.append((name, zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=False,
                                                   write_content_size=False, write_dict_id=False)))
    return out


def identify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """(language, margin) of a whole text; the margin is the share of bytes saved on the second."""
    words = plain_words(text)
    if not words or not dictionaries:
        return UNKNOWN, 0.0
    blocks = [words[i:i + BLOCK_BYTES] for i in range(0, len(words), BLOCK_BYTES)]
    sizes = sorted((sum(len(coder.compress(b)) for b in blocks), name)
                   for name, coder in _encoders(dictionaries))
    return sizes[0][1], 1.0 if len(sizes) == 1 else 1 - sizes[0][0] / sizes[1][0]


def language_column(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """Struct column (lang, score, accepted) of a text column.

    ``accepted`` is false where the margin is narrow. Texts that are null or have no letter are
    ``und`` with score 0; ties go to the first name in the alphabet.
    """
    known = tuple(dictionaries.items())

    @F.pandas_udf("lang string, score double, accepted boolean")
    def languages(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([identify(t, known) for t in texts], columns=["lang", "score"])
        return found.assign(accepted=found["score"] >= LEAST_MARGIN)

    return languages(text)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from dictionaries that never saw a fifth of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    known = learn_dictionaries(docs, ~held_out(5, 0))
    return docs.select("doc_id", held_out(5, 0).alias("held_out"),
                       language_column(F.col("text"), known).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
        "found.accepted")
