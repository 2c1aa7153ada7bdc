"""Identifier handling: compact IRIs to CURIEs and expand CURIEs to IRIs.

The prefix registry is a small, fixed table of (prefix, iri_prefix, priority)
rows.  When it holds at most ``max_inline`` rows it is turned into plain
Column expressions (a CASE chain for compaction, a map literal for
expansion) that run inside whole-stage code generation with no join at all.
A larger registry is used through joins over the distinct identifiers only,
so the big tables are never multiplied by the registry size.

Rules:

* compaction: the longest ``iri_prefix`` that starts the IRI wins (ties:
  smaller priority, then smaller prefix); the CURIE is the upper-case prefix,
  ':' and the rest of the IRI, with 'OBO:' written 'obo:' and 'NCBITAXON:'
  written 'NCBITaxon:'.  Without a match an IRI holding 'http://dbpedia.org'
  becomes 'DBR:' plus its last path segment; any other IRI is kept.
* normalisation of a raw node reference: a value holding neither '<' nor
  'http' is kept; otherwise '<' and '>' are removed, the value is split on
  ',', each piece is stripped and compacted, and the pieces are joined with
  ',' in their order.
* expansion: a CURIE holding 'DBR' becomes the dbpedia resource IRI of its
  second ':'-separated token; otherwise the prefix before the first ':' is
  looked up case-insensitively (smallest priority, then shortest and
  smallest iri_prefix) and the local id appended.  Unknown prefixes and
  values without ':' give null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions.text import strip_ws

DBPEDIA_RESOURCE = "http://dbpedia.org/resource/"
DBPEDIA_MARK = "http://dbpedia.org"


def _display_prefix(prefix: str) -> str:
    up = prefix.upper()
    # upper-case prefixes that keep their registry spelling
    return {"OBO": "obo", "NCBITAXON": "NCBITaxon"}.get(up, up)


def _unmatched_iri(iri: Column) -> Column:
    return F.when(iri.contains(DBPEDIA_MARK), F.concat(F.lit("DBR:"), F.substring_index(iri, "/", -1))).otherwise(iri)


def _needs_normalising(raw: Column) -> Column:
    return raw.contains("<") | raw.contains("http")


class PrefixRegistry:
    """A prefix registry bound to one DataFrame of (prefix, iri_prefix, priority)."""

    def __init__(self, prefixes: DataFrame, max_inline: int = 400):
        self.df = prefixes.select("prefix", "iri_prefix", "priority").dropDuplicates()
        # a bounded peek decides the strategy: never more than max_inline + 1 rows reach the driver
        peek = self.df.limit(max_inline + 1).collect() if max_inline > 0 else [None]
        self.inline = len(peek) <= max_inline
        self._rows = [r for r in peek if r is not None] if self.inline else []

    # ---- compaction -------------------------------------------------------
    def _compaction_rules(self) -> list[tuple[str, str]]:
        best: dict[str, tuple[int, str]] = {}
        for r in self._rows:
            key = (r["priority"], r["prefix"])
            if r["iri_prefix"] not in best or key < best[r["iri_prefix"]]:
                best[r["iri_prefix"]] = key
        ordered = sorted(best.items(), key=lambda kv: (-len(kv[0]), kv[1][0], kv[1][1]))
        return [(iri_prefix, _display_prefix(prefix)) for iri_prefix, (_, prefix) in ordered]

    def compact(self, iri: Column) -> Column:
        """CURIE of one IRI (inline registries only)."""
        assert self.inline, "compact() needs an inline registry; use compact_table()"
        expr = None
        for iri_prefix, shown in self._compaction_rules():
            branch = F.concat(F.lit(shown + ":"), F.substring(iri, len(iri_prefix) + 1, 1 << 30))
            cond = iri.startswith(iri_prefix)
            expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
        return _unmatched_iri(iri) if expr is None else expr.otherwise(_unmatched_iri(iri))

    def compact_table(self, iris: DataFrame, col: str = "iri") -> DataFrame:
        """(iri, curie) for the distinct IRIs of ``iris[col]``; works for any registry size."""
        distinct = iris.select(F.col(col).alias("iri")).where(F.col("iri").isNotNull()).distinct()
        if self.inline:
            return distinct.withColumn("curie", self.compact(F.col("iri")))
        # candidate prefixes of every IRI, equi-joined with the registry
        reg = (
            self.df.groupBy("iri_prefix")
            .agg(F.min(F.struct("priority", "prefix")).alias("best"))
            .select("iri_prefix", F.col("best.prefix").alias("prefix"))
        )
        cands = distinct.select(
            "iri", F.explode(F.sequence(F.lit(1), F.length("iri"))).alias("n")
        ).select("iri", F.expr("substring(iri, 1, n)").alias("iri_prefix"))
        hits = cands.join(reg, "iri_prefix").groupBy("iri").agg(
            F.max_by(F.struct("iri_prefix", "prefix"), F.length("iri_prefix")).alias("m")
        )
        up = F.upper(F.col("m.prefix"))
        shown = F.when(up == "OBO", "obo").when(up == "NCBITAXON", "NCBITaxon").otherwise(up)
        return (
            distinct.join(hits, "iri", "left")
            .select(
                "iri",
                F.when(
                    F.col("m").isNotNull(),
                    F.concat(shown, F.lit(":"), F.expr("substring(iri, length(m.iri_prefix) + 1)")),
                ).otherwise(_unmatched_iri(F.col("iri"))).alias("curie"),
            )
        )

    # ---- normalisation of raw node references --------------------------------
    def normalize(self, raw: Column) -> Column:
        """Normalised form of a raw node reference (inline registries only)."""
        cleaned = F.regexp_replace(raw, "[<>]", "")
        # one code path for single values and lists keeps a single copy of the compaction chain
        # and a first pass strips every value once, not once for every prefix
        stripped = F.transform(F.split(cleaned, ","), strip_ws)
        listed = F.array_join(F.transform(stripped, self.compact), ",")
        return F.when(_needs_normalising(raw), listed).otherwise(raw)

    def normalized_values(self, values: DataFrame, col: str = "raw") -> DataFrame:
        """(raw, normalized) for the distinct values of ``values[col]``."""
        distinct = values.select(F.col(col).alias("raw")).where(F.col("raw").isNotNull()).distinct()
        if self.inline:
            return distinct.withColumn("normalized", self.normalize(F.col("raw")))
        todo = distinct.where(_needs_normalising(F.col("raw")))
        pieces = todo.select(
            "raw", F.posexplode(F.split(F.regexp_replace("raw", "[<>]", ""), ",")).alias("pos", "piece")
        ).withColumn("piece", strip_ws(F.col("piece")))
        curies = self.compact_table(pieces, "piece")
        joined = (
            pieces.join(curies, pieces.piece == curies.iri, "left")
            .select("raw", "pos", F.coalesce("curie", "piece").alias("curie"))
            .groupBy("raw")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "curie"))).alias("parts"))
            .select("raw", F.array_join(F.col("parts.curie"), ",").alias("normalized"))
        )
        kept = distinct.where(~_needs_normalising(F.col("raw"))).withColumn("normalized", F.col("raw"))
        return kept.unionByName(joined)

    def normalize_columns(self, df: DataFrame, cols: list[str]) -> DataFrame:
        """Replace each named column by its normalised form."""
        if self.inline:
            return df.withColumns({c: self.normalize(F.col(c)) for c in cols})
        out = df
        for c in cols:
            lookup = self.normalized_values(df.select(c), c).withColumnRenamed("raw", f"__raw_{c}")
            out = (
                out.join(lookup, out[c] == lookup[f"__raw_{c}"], "left")
                .withColumn(c, F.coalesce(F.col("normalized"), F.col(c)))
                .drop("normalized", f"__raw_{c}")
            )
        return out

    # ---- expansion --------------------------------------------------------
    def _expansion_rules(self) -> dict[str, str]:
        best: dict[str, tuple[int, int, str]] = {}
        for r in self._rows:
            key = (r["priority"], len(r["iri_prefix"]), r["iri_prefix"])
            p = r["prefix"].lower()
            if p not in best or key < best[p]:
                best[p] = key
        return {p: v[2] for p, v in best.items()}

    def _expansion_table(self) -> DataFrame:
        return (
            self.df.withColumn("lp", F.lower("prefix"))
            .groupBy("lp")
            .agg(F.min(F.struct("priority", F.length("iri_prefix").alias("len"), "iri_prefix")).alias("b"))
            .select("lp", F.col("b.iri_prefix").alias("iri_prefix"))
        )

    def expand(self, curie: Column) -> Column:
        """IRI of one CURIE (inline registries only)."""
        assert self.inline, "expand() needs an inline registry; use expand_table()"
        rules = self._expansion_rules()
        pairs = []
        for p in sorted(rules):
            pairs += [F.lit(p), F.lit(rules[p])]
        lookup = F.create_map(*pairs) if pairs else F.create_map().cast("map<string,string>")
        prefix = F.lower(F.substring_index(curie, ":", 1))
        found = F.try_element_at(lookup, prefix)
        local_id = F.substring(curie, F.instr(curie, ":") + 1, F.lit(1 << 30))
        return (
            F.when(curie.contains("DBR"), F.concat(F.lit(DBPEDIA_RESOURCE), F.try_element_at(F.split(curie, ":"), F.lit(2))))
            .when(~curie.contains(":"), F.lit(None).cast("string"))
            .otherwise(F.concat(found, local_id))
        )

    def expand_table(self, curies: DataFrame, col: str = "curie") -> DataFrame:
        """(curie, iri) for the distinct values of ``curies[col]``."""
        distinct = curies.select(F.col(col).alias("curie")).where(F.col("curie").isNotNull()).distinct()
        if self.inline:
            return distinct.withColumn("iri", self.expand(F.col("curie")))
        c = F.col("curie")
        keyed = distinct.withColumn("lp", F.when(c.contains(":"), F.lower(F.substring_index(c, ":", 1))))
        return keyed.join(self._expansion_table(), "lp", "left").select(
            "curie",
            F.when(c.contains("DBR"), F.concat(F.lit(DBPEDIA_RESOURCE), F.try_element_at(F.split(c, ":"), F.lit(2))))
            .when(~c.contains(":"), F.lit(None).cast("string"))
            .otherwise(F.concat("iri_prefix", F.expr("substring(curie, instr(curie, ':') + 1)")))
            .alias("iri"),
        )

    def with_iri(self, df: DataFrame, curie_col: str, iri_col: str = "IRI") -> DataFrame:
        """Add the expanded IRI of ``curie_col`` as ``iri_col``."""
        if self.inline:
            return df.withColumn(iri_col, self.expand(F.col(curie_col)))
        lookup = self.expand_table(df, curie_col).withColumnRenamed("iri", iri_col)
        return df.join(lookup, df[curie_col] == lookup["curie"], "left").drop("curie")
