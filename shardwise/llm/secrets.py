"""Finding secrets and telling live-looking ones from published examples.

Three patterns find candidates in every text. The values are then counted over the whole corpus:
a value that several owners use is a copied example; one that a single owner uses, in whatever
number of repositories, looks like a credential of that owner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardwise.functions.json_doc import once
from shardwise.workspace import freeze

ASSIGN = r"((?i)password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
#: Kind, pattern, group that holds the value, and the least length of the value.
PATTERNS = [("assign", ASSIGN, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]{24,}", 0, 24)]
#: A value that so many owners share is an example.
EXAMPLE_OWNERS = 2


def _running_totals(sizes: Column) -> Column:
    """The sums of the array up to each entry.

    Every step adds the sum that ends a power of two before, so n entries take log n passes over the
    array; appending them one by one would copy the array for each.
    """
    steps = F.filter(F.array(*(F.lit(1 << k) for k in range(31))), lambda step: step < F.size(sizes))
    return F.aggregate(steps, sizes, lambda sums, step: F.transform(sums, lambda x, i: x + F.when(i >= step, F.get(sums, i - step)).otherwise(0)))


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Array of ``start, end, kind, value`` of the matches, positions in code points.

    Spark has no function for the places of all matches, but they follow from the lengths of the
    matches and of the pieces between them.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    sizes = F.zip_with(F.split(text, pattern, -1), whole, lambda gap, match: F.struct((F.char_length(gap) + F.char_length(match)).alias("step"), F.char_length(match).alias("length")))
    items = F.slice(F.arrays_zip(sizes.alias("size"), value.alias("value")), 1, F.size(whole))

    def place(found: Column) -> Column:
        ends = _running_totals(F.transform(found, lambda m: F.coalesce(m["size"]["step"], F.lit(0))))
        return F.zip_with(found, ends, lambda m, end: F.struct((end - m["size"]["length"]).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value")))

    nothing = F.array().cast("array<struct<start:int,end:int,kind:string,value:string>>")
    return F.when(text.rlike(pattern), F.filter(once(items, place), lambda s: F.char_length(s["value"]) >= least)).otherwise(nothing)


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """``docs`` with the array ``spans`` (``start, end, kind, value``) in the order of the kinds.

    Matches of one kind don't overlap; those of different kinds may. Null texts have none.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(spans, F.concat(*(_spans(text, *p) for p in PATTERNS)))


def judge_secrets(docs: DataFrame, repository: str, owner: str, text: str = "text", keep: tuple[str, ...] = (), example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Secrets of every row of ``docs`` with their spread over the corpus.

    Returns the columns ``keep`` and ``secrets``, an array of ``start, end, kind, live, owners,
    repositories`` by start and order of kind. ``live`` marks values of fewer than
    ``example_owners`` owners. A missing owner or repository counts as one that nobody else has
    in common. Repeated rows are judged each, and count once.
    """
    found = find_secrets(docs.withColumns({"_repository": F.col(repository).cast("string"), "_owner": F.col(owner).cast("string")}), text)
    rows = freeze(found.select(*keep, "_repository", "_owner", F.transform("secrets", lambda s: s.withField("value", F.sha2(s["value"], 256))).alias("secrets")).withColumn("_row", F.monotonically_increasing_id()))
    candidates = rows.select("_row", "_repository", "_owner", F.explode("secrets").alias("s"))
    # Distinct triples are made before values are gathered, so a value copied everywhere stays small.
    triples = candidates.select("s.value", "_owner", "_repository").distinct()
    owners = triples.groupBy("value", "_owner").agg(F.count("*").alias("repositories")).groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    judged = candidates.select("_row", "s.*").join(owners, "value")
    order = F.element_at(F.create_map(*(F.lit(x) for i, p in enumerate(PATTERNS) for x in (p[0], i))), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end", "kind", (F.col("owners") < example_owners).alias("live"), "owners", "repositories")
    by_row = judged.groupBy("_row").agg(F.array_sort(F.collect_list(span)).alias("found"))
    return rows.drop("secrets").join(by_row, "_row", "left").select(*keep, F.coalesce("found", F.array().cast(by_row.schema["found"].dataType)).alias("secrets"))
