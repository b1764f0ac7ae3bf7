"""Benchmark questions that leaked into a corpus, also with other numbers or names.

Texts are brought to templates: numbers, units after them and names become typed
placeholders. Windows of template tokens are hash-joined with those of the benchmark, and
what stands in the placeholders must map one-to-one between the question and the document.
Windows are also joined by their plain words, so that copies are found whatever they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table, save_table

WINDOW = 8
# A leak shares this many windows in a row, thus 13 words, or the whole of a shorter item.
MIN_WINDOWS = 6
# Placeholders a window may hold to be found by its template; more would match unrelated text.
MAX_SLOTS = 4
# Keys of benchmark windows up to this number are written into the scan as a filter.
MAX_LISTED = 1 << 16
# Up to this number they are sent to every executor, at about 50 bytes each.
MAX_SENT_KEYS = 1 << 21
# Up to this number the windows are sent with their words, at about 100 bytes each.
MAX_BROADCAST = 1 << 18

NUMBER, UNIT, NAME = "<number>", "<unit>", "<name>"
UNITS = ["%", "percent", "cm", "m", "km", "mm", "inches", "feet", "miles", "g", "kg", "mg", "pounds", "l", "ml",
         "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "cents"]
# Words that are no names when capitalised, as they often start a sentence.
COMMON = """
a about after again all also although among an and another any are as assume at because before both but by calculate
can choose compare complete compute consider could define describe determine did do does draw during each either
estimate evaluate every everyone explain find first for from given had has have he her here his how however i if
imagine in instead is it its last later let list look many may more most must my name next no none not now of on once
one only or other our over please prove read second select she should show similarly simplify since so solve some
sort sum suppose that the their then there therefore these they this those three through thus to today together two
under until use using was we were what when where whether which while who whom whose why will with within without
would write yes yet you your
aber als am auf aus bei das dass dem den der des die durch ein eine einem einen einer er es für hat ich ihr im ist man
mit nach nicht oder sie sind und viele vom von wann warum was welche welcher welches wenn wer wie wir wo zu zum zur
au aux avec ce ces cette combien comment dans de deux du elle elles en est et il ils je la le les leur mais nous où par
pour pourquoi quand que quel quelle quelles quels qui sa se ses son sont sur un une vous
al como con cómo cuando cuándo cuál cuáles cuánto cuánta cuántos cuántas del dónde el ella ellos entre era es esta este
esto hay las lo los más no para pero por qué quién según ser si sin sobre su sus también una uno unos y ya
""".split()
# May stand before the digits of a number.
SIGNS = "$€£¥+-\u2212±"
MARKS = ".,;:!?\"'()[]"


def template_tokens(words: Column) -> Column:
    """Template token of each word: lower-case without punctuation around it, or a placeholder.
    Names are capitalised words that go on in lower case and are not common; what stands
    around a word does not matter, so that a question reads the same in every text."""

    bare = F.transform(words, lambda word: F.btrim(word, F.lit(MARKS)))
    number = lambda text: F.ltrim(text, F.lit(SIGNS)).between("0", "9~")
    before = lambda texts, at: F.when(at > 0, F.element_at(texts, at))
    return F.transform(bare, lambda word, at: (
        F.when(number(word), NUMBER)
        .when(word.isin(UNITS) & number(before(bare, at)), UNIT)
        .when(word.between("A", "Z~") & (F.upper(word) != word) & ~F.lower(word).isin(COMMON), NAME)
        .otherwise(F.lower(word))))


def _starts(length: int) -> Column:
    """Where a text's windows of ``length`` words start; null if it is shorter."""
    return F.when(F.size("tokens") >= length, F.sequence(F.lit(1), F.size("tokens") - length + 1))


def _windows(texts: DataFrame, carried: list[str], length: int, listed: list[int] | None = None,
             starts: Column | None = None) -> DataFrame:
    """``carried`` and (at, template, plain, words, tokens) of the windows of ``length`` words,
    where template and plain are the keys of the template tokens and of the lower-case words;
    with ``listed`` only windows with a key in the list, with ``starts`` only those that start there."""
    key = lambda name, at: F.xxhash64(F.slice(name, at, length))
    starts = _starts(length) if starts is None else starts
    if listed is not None:
        starts = F.filter(starts, lambda at: F.exists(
            F.array(key("tokens", at), key("plain", at)), lambda each: each.isin(listed)))
    cut = lambda at: F.struct(at.alias("at"), key("tokens", at).alias("template"), key("plain", at).alias("plain"),
                              F.slice("words", at, length).alias("words"), F.slice("tokens", at, length).alias("tokens"))
    return texts.select(*carried, F.explode(F.transform(starts, cut)).alias("window")).select(*carried, "window.*")


def _windows_among(texts: DataFrame, keys: DataFrame, n_keys: int, length: int) -> DataFrame:
    """The windows of ``texts`` with one of very many ``keys``. Places and keys are compared
    first, without words; then only documents with a hit are read again for theirs."""
    key = lambda name, at: F.xxhash64(F.slice(name, at, length))
    places = texts.select("doc_id", F.explode(F.transform(_starts(length), lambda at: F.struct(
        at.alias("at"), F.array(key("tokens", at), key("plain", at)).alias("keys")))).alias("place"))
    places = places.select("doc_id", "place.at", F.explode("place.keys").alias("key"))
    hits = places.join(F.broadcast(keys) if n_keys <= MAX_SENT_KEYS else keys, "key", "left_semi")
    hits = hits.groupBy(F.col("doc_id").alias("hit_id")).agg(F.collect_set("at").alias("hits"))
    # Documents that share an id share their places too; keys made anew tell them apart.
    found = texts.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")))
    return _windows(found, ["doc_id"], length, starts=F.filter("hits", lambda at: at <= F.size("tokens") - length + 1))


def _split(texts: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    words = texts.select(F.col(id_col).alias(name), F.split(F.col(text_col), r"\s+").alias("words"))
    plain = F.transform("words", lambda word: F.lower(F.btrim(word, F.lit(MARKS))))
    return words.withColumn("tokens", template_tokens(F.col("words"))).withColumn("plain", plain)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id") -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, at (first word of the match),
    n_windows and ``changed`` (whether numbers, units or names differ from the item).

    A leak shares at least six windows of eight template tokens with an item, at the same
    distance, or all of them if the item has fewer; items under eight words must occur
    whole and word for word, as their shape alone would fit unrelated text.
    Windows with more than four placeholders are only found with equal words. Where values
    differ, it is thus enough to share six of the other windows, or all if there are fewer.
    A value in the item must always stand for the same value in the document, and the other
    way round. Null and empty texts on either side match nothing. Repeated items and documents
    are each reported once per pair of ids. Other columns are not read.
    """
    items = _split(benchmark.where(F.length(F.trim(text_col)) > 0).dropDuplicates([item_col, text_col]),
                   item_col, text_col, "item_id")
    items = save_table(items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW))), "benchmark-items")
    texts = _split(docs, id_col, text_col, "doc_id")
    lengths = sorted(row[0] for row in items.select("length").distinct().collect())
    found = [_matches(texts, items.where(F.col("length") == length), length) for length in lengths]
    if not found:
        found = [_matches(texts, items, WINDOW)]
    matches = found[0]
    for more in found[1:]:
        matches = matches.unionByName(more)

    aligned = matches.groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set(F.struct("item_at", "by_template")).alias("shared"), F.min("at").alias("at"),
        F.first("needed").alias("needed"), F.first("needed_by_template").alias("needed_by_template"),
        F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"))
    one_to_one = lambda side: F.size(F.array_distinct(F.col(f"slots.{side}"))) == F.size("slots")
    changed = F.exists("slots", lambda slot: slot["item"] != slot["doc"])
    n_by_template = F.size(F.filter("shared", lambda window: window["by_template"]))
    enough = (F.col("n_windows") >= F.col("needed")) | (
        (F.col("needed_by_template") > 0) & (n_by_template >= F.col("needed_by_template")))
    leaks = aligned.withColumn("n_windows", F.size("shared")).where(enough & one_to_one("item") & one_to_one("doc"))
    return leaks.groupBy("doc_id", "item_id").agg(
        F.min("at").alias("at"), F.max("n_windows").alias("n_windows"), F.min(changed).alias("changed"))


def _matches(texts: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Windows of ``length`` that documents share with items, with the values in their slots."""
    # A short item has too few plain words to be told from unrelated text by its template.
    few_slots = lambda tokens: F.lit(length == WINDOW) & (
        F.size(F.filter(tokens, lambda token: token.isin(NUMBER, UNIT, NAME))) <= MAX_SLOTS)
    n_windows = F.size("tokens") - length + 1
    n_by_template = F.size(F.filter(F.sequence(F.lit(1), n_windows), lambda at: few_slots(F.slice("tokens", at, length))))
    items = items.withColumn("needed", F.least(n_windows, F.lit(MIN_WINDOWS))).withColumn(
        "needed_by_template", F.least(n_by_template, F.lit(MIN_WINDOWS)))
    keys = F.when(F.col("by_template"), F.array_distinct(F.array("template", "plain"))).otherwise(F.array("plain"))
    of_items = save_table(
        _windows(items, ["item_id", "needed", "needed_by_template"], length)
        .withColumn("by_template", few_slots("tokens"))
        .select("item_id", F.explode(keys).alias("key"), "needed", "needed_by_template", "by_template",
                F.col("at").alias("item_at"), F.col("words").alias("item_words")),
        "benchmark-windows")
    n = of_items.count()
    keys = of_items.select("key").distinct()
    if n <= MAX_LISTED:
        of_docs = _windows(texts, ["doc_id"], length, [row[0] for row in keys.collect()])
    else:
        of_docs = _windows_among(texts, keys, n, length)
    of_docs = of_docs.withColumn("key", F.explode(F.array_distinct(F.array("template", "plain"))))
    pair = F.zip_with("item_words", "words", lambda item, doc: F.struct(
        F.lower(F.btrim(item, F.lit(MARKS))).alias("item"), F.lower(F.btrim(doc, F.lit(MARKS))).alias("doc")))
    filled = F.filter(F.zip_with("tokens", pair, lambda token, both: F.when(
        token.isin(NUMBER, UNIT, NAME), both)), lambda both: both.isNotNull())
    joined = of_docs.join(F.broadcast(of_items) if n <= MAX_BROADCAST else of_items, "key")
    return joined.select("doc_id", "item_id", "at", "item_at", "needed", "needed_by_template",
                         "by_template", filled.alias("slots"))


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
