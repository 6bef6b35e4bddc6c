"""Secrets in texts, told apart from widely copied examples by who else has them. Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from stratum.llm.tables import stored

#: Kinds in their order: pattern, group that holds the secret, least length of that group.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "key": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}", 0, 20),
}
BASE = list(KINDS)[:3]


def _spans(pieces: str, matches: str) -> Column:
    """Start and end (code points) of each match, from the pieces between matches and the matches."""
    return F.expr(f"""
        aggregate(
            arrays_zip(transform({pieces}, x -> char_length(x)), transform({matches}, x -> char_length(x))),
            named_struct('at', 0, 'spans', cast(array() as array<array<int>>)),
            (a, x) -> named_struct(
                'at', a.at + x['0'] + coalesce(x['1'], 0),
                'spans', if(x['1'] is null, a.spans, concat(a.spans, array(array(a.at + x['0'], a.at + x['0'] + x['1']))))),
            a -> a.spans)""")


def candidates(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by ``found``: all matches as start, kind (its place in ``KINDS``), end and secret's hash."""
    for kind, (pattern, group, least) in KINDS.items():
        rows = rows.withColumn("pieces", F.split("text", pattern, -1))
        has = F.size("pieces") > 1
        rows = (
            rows.withColumn("matches", F.when(has, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(F.array()))
            .withColumn("values", F.when(has, F.regexp_extract_all("text", F.lit(pattern), F.lit(group))).otherwise(F.array()))
            .withColumn("spans", F.when(has, _spans("pieces", "matches")).otherwise(F.expr("cast(array() as array<array<int>>)")))
            .withColumn(kind, F.expr(f"""
                transform(
                    filter(arrays_zip(spans, values), x -> char_length(x.values) >= {least}),
                    x -> named_struct('start', x.spans[0], 'kind', {list(KINDS).index(kind)}, 'end', x.spans[1], 'secret', xxhash64(x.values)))"""))
            .drop("pieces", "matches", "values", "spans")
        )
    base = F.concat(*BASE)
    return rows.withColumn("base", base).withColumn(
        "found", F.expr("array_sort(concat(base, filter(`key`, k -> not exists(base, b -> b.start < k.end and k.start < b.end))))")
    ).drop("text", "base", *KINDS)


def joined(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', array({names})[x.kind], x.start, x.end)), ',')")


def find_secrets(docs: DataFrame, owner: Column, repository: Column, example_owners: int = 3) -> DataFrame:
    """Secrets of every text: ``doc_id, found, live``, arrays of ``start, kind, end, secret`` by start and kind.

    ``found`` holds every match of the named kinds, and long mixed strings (kind ``key``) outside them if
    they look live. A secret looks live if fewer than ``example_owners`` distinct owners have it anywhere in
    the corpus; what more of them share is a copied example. Secrets are compared by hash. ``live`` holds
    the live-looking spans with the number of ``repositories`` that have the secret.

    Null texts count as empty, null owners and repositories are not counted, and repeated rows are reported
    as often as they occur. Other columns are ignored.
    """
    rows = stored(
        candidates(docs.select(
            "doc_id", owner.cast("string").alias("owner"), repository.cast("string").alias("repository"),
            F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"),
        )),
        "secret-candidates",
    )
    single = rows.where("size(found) > 0").select("row", "owner", "repository", F.explode("found").alias("span"))
    owned = stored(
        single.groupBy(F.col("span.secret").alias("secret")).agg(
            F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
        ),
        "secret-owners",
    )
    live = (
        single.withColumn("secret", F.col("span.secret")).join(owned.where(F.col("owners") < example_owners), "secret")
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("span.*", "repositories"))).alias("live"))
    )
    return rows.join(stored(live, "live-secrets"), "row", "left").select(
        "doc_id",
        F.expr(f"filter(found, x -> x.kind < {len(BASE)} or exists(live, y -> y.start = x.start and y.kind = x.kind))").alias("found"),
        F.coalesce("live", F.expr("array()")).alias("live"),
    )
