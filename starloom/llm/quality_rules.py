"""Line-first quality rules: clean a document line by line, then judge what is left of it.

Each line is held against punctuation, navigation and boilerplate rules; lines
that fail are removed, and a document that loses too much of its text is
rejected.  Documents of a few words, or made largely of repeated runs of
words, are rejected whatever their lines.

Everything is a Spark expression over one row, so no text is shuffled or
leaves the JVM.

Odd input: a NULL or blank text has no words and is rejected.  A text without
line breaks is one line.  Repeated rows get equal results.  An empty table
gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from itertools import groupby
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.native import words_of
from starloom.sources.tables import table_path

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
# A document is rejected when less than this share of its characters is left.
LEAST_KEPT_SHARE = 0.5

SYMBOLS = "#*$%&|<>"
# More marks than one in this many characters is not prose.
CHARACTERS_PER_SYMBOL = 20
SHOUTED_ENDS = r"[!?]{2,}"
SEPARATORS = r"[|»›•·>]"
SENTENCE_END = r"[.!?:;…。][\"'”’»)\]]*\s*$"
# A menu often has one entry per line: so many short lines in a row, none of which ends like a sentence.
MENU_LINES = 3
MENU_ENTRY_WORDS = 3
MENU_ENTRY_CHARACTERS = 40
# Phrases of web page furniture and notices in English, French, German and Spanish, matched in lower-case lines.
BOILERPLATE = (
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy", "we use cookies",
    "accept cookies", "enable javascript", "click here", "read more", "sign up", "log in", "subscribe to our",
    "follow us on", "share this", "lorem ipsum",
    "tous droits réservés", "conditions d'utilisation", "mentions légales", "politique de confidentialité",
    "nous utilisons des cookies", "accepter les cookies", "activer javascript", "cliquez ici", "lire la suite",
    "se connecter", "abonnez-vous", "suivez-nous",
    "alle rechte vorbehalten", "nutzungsbedingungen", "datenschutzerklärung", "wir verwenden cookies",
    "cookies akzeptieren", "javascript aktivieren", "hier klicken", "weiterlesen", "jetzt anmelden",
    "newsletter abonnieren", "folgen sie uns",
    "todos los derechos reservados", "condiciones de uso", "aviso legal", "política de privacidad", "usamos cookies",
    "utilizamos cookies", "aceptar cookies", "haga clic aquí", "leer más", "iniciar sesión", "suscríbete", "síguenos en",
)


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def _symbols(text: Column) -> Column:
    """How many symbol characters a text holds; most texts hold none and are only searched."""
    return F.when(text.rlike(f"[{SYMBOLS}]"), F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))).otherwise(0)


def _any_phrase(phrases: tuple[str, ...]) -> str:
    """A pattern for any of the phrases at the start of a word; those with the same first letter are tried together."""
    groups = groupby(sorted(phrases), key=lambda phrase: phrase[0])
    return r"\b(?:" + "|".join(f"{first}(?:{'|'.join(p[1:] for p in same)})" for first, same in groups) + ")"


def _good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules."""
    length = F.length(line)
    littered = _symbols(line) * CHARACTERS_PER_SYMBOL > length
    shouted = _count(line, SHOUTED_ENDS) * 2 * CHARACTERS_PER_SYMBOL > length
    menu = (_count(line, SEPARATORS) >= 3) & ~line.rlike(SENTENCE_END)
    marked = line.rlike(f"[{SYMBOLS}]|{SHOUTED_ENDS}|{SEPARATORS}")
    # Boilerplate fills a line; a long paragraph that mentions a phrase is prose.
    furniture = (length < 200) & F.lower(line).rlike(_any_phrase(BOILERPLATE))
    return ~furniture & (~marked | ~(littered | shouted | menu))


def _menu_entry(line: Column) -> Column:
    """Whether a line could be an entry of a menu: a few words and no end of a sentence."""
    too_long = rf"(?:[^\x20\x09-\x0D]+[\x20\x09-\x0D]+){{{MENU_ENTRY_WORDS}}}[^\x20\x09-\x0D]"
    return (F.length(line) <= MENU_ENTRY_CHARACTERS) & ~line.rlike(too_long) & ~line.rlike(SENTENCE_END)


def _in_menu(entries: str, at: Column) -> Column:
    """Whether line ``at`` is part of ``MENU_LINES`` possible entries in a row."""
    entry = lambda step: F.coalesce(F.get(F.col(entries), at + step), F.lit(False))
    rows = [reduce(and_, [entry(first + i) for i in range(MENU_LINES)]) for first in range(1 - MENU_LINES, 1)]
    return entry(0) & reduce(or_, rows)


def _with_run_hashes(rows: DataFrame) -> DataFrame:
    """Add ``windows``: a hash of every run of five words, from pairs, then pairs of pairs, then one more word."""
    ahead = lambda hashes, step: lambda x, i: F.xxhash64(x, F.get(F.col(hashes), i + step))
    rows = rows.withColumn("singles", F.transform("words", lambda x: F.xxhash64(x)))
    rows = rows.withColumn("pairs", F.transform("singles", ahead("singles", 1)))
    rows = rows.withColumn("fours", F.transform("pairs", ahead("pairs", 2)))
    fives = F.transform("fours", ahead("singles", 4))
    return rows.withColumn("windows", F.slice(fives, F.lit(1), F.greatest(F.size("words") - 4, F.lit(0)))).drop(
        "singles", "pairs", "fours")


def _repeated_words(ordered: str) -> Column:
    """Words inside runs of ``WINDOW_WORDS`` words that occur twice or more in the text."""
    same = lambda near, x: F.coalesce(F.get(F.col(ordered), near)["hash"] == x["hash"], F.lit(False))
    repeated = F.filter(ordered, lambda x, i: same(i - 1, x) | same(i + 1, x))
    starts = F.sort_array(F.transform(repeated, lambda x: x["place"]))
    # Every run adds the words that the run before it did not reach.
    state = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW_WORDS).alias("last"))
    return F.aggregate(starts, state, lambda s, at: F.struct(
        (s["total"] + F.least(at - s["last"], F.lit(WINDOW_WORDS))).alias("total"), at.alias("last")),
        lambda s: s["total"])


def apply_line_rules(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add one struct column ``quality``: the measures, ``base_failed``, ``kept`` and the ``cleaned`` text.

    A column of that name in ``documents`` is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.struct("*").alias("row"), text.alias("text"), words_of(text_column).alias("words"),
                            F.split(text, "\n", -1).alias("lines"))
    rows = rows.select(
        "row", "text", "words", F.filter("lines", lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("worded"))
    rows = _with_run_hashes(rows)
    # Only texts with a repeated window need their windows put in order.
    rows = rows.withColumn("ordered", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform(
            "windows", lambda x, i: F.struct(x.alias("hash"), i.alias("place"))))))
    rows = rows.withColumn("entries", F.transform("worded", _menu_entry))
    rows = rows.withColumn("good", F.filter("worded", lambda x, i: _good_line(x) & ~_in_menu("entries", i)))
    kept_chars, all_chars = F.length(F.array_join("good", "")), F.length(F.array_join("worded", ""))
    measured = rows.select(
        "row", F.array_join("good", "\n").alias("cleaned"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _symbols(F.col("text")).cast("long").alias("n_symbols"),
        (F.size("worded") - F.size(F.array_distinct("worded"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_repeated_words("ordered"), F.lit(0)).cast("long").alias("n_repeat_words"),
        (kept_chars >= all_chars * LEAST_KEPT_SHARE).alias("enough"))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return measured.select(*[F.col("row")[c].alias(c) for c in documents.columns if c != "quality"], F.struct(
        *names, failed.alias("base_failed"), (~failed & F.col("enough")).alias("kept"), "cleaned").alias("quality"))


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that are kept, with the same columns and cleaned ``text``; ``n_chars`` is its new length."""
    judged = apply_line_rules(documents)
    # Spark would move a plain filter below the steps that compute the verdict, and so compute each of them many
    # times over.  It leaves a filter in place that reads a row's running number.
    numbered = judged.withColumn("quality", F.struct("quality.*", F.monotonically_increasing_id().alias("row")))
    kept = numbered.where("quality.kept and quality.row >= 0")
    cleaned = F.col("quality.cleaned")
    new = {"text": cleaned, "n_chars": F.length(cleaned).cast("long")}
    return kept.select(*[new[c].alias(c) if c in new else F.col(c) for c in documents.columns if c != "quality"])


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    judged = apply_line_rules(spark.read.parquet(table_path(source_dir, "documents")).select("doc_id", "text"))
    return judged.select("doc_id", "quality.*").drop("cleaned")
