"""Choice among terms that carry the same name, learned from earlier mappings.

Text alone cannot tell such terms apart.  What the mapper chose before can: for the record itself, for
records of the same trait in the same category, and for the trait in general.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.functions.text import normal_form
from termweave.operators import mappings as M
from termweave.operators import records as R
from termweave.plans.context import Inputs
from termweave.plans.text_mapping import candidate_terms
from termweave.sources.tables import read_table

#: Record fields that describe what a study is about, coarse ones first.
FIELDS = ("category", "subcategory")


def choose_terms(records: DataFrame, names: DataFrame, earlier: DataFrame) -> DataFrame:
    """(id, candidates, IRI): the term chosen for every record whose trait is the name of one.

    ``records`` holds one row per id with trait and :data:`FIELDS`, ``names`` (text, IRI) and ``earlier`` one
    (id, IRI) per record mapped before.  The record's own earlier term comes first, then the term that
    most records of the same trait and fields had, then of the same trait; what is still equal goes to
    the smaller IRI.  Traits and names are compared without regard to case and outer white space.
    """
    names = names.select(normal_form(F.col("text")).alias("name"), "IRI").where("name is not null and IRI is not null").distinct()
    sizes = names.groupBy("name").agg(F.count("*").alias("candidates"))
    keyed = records.select("id", normal_form(F.col("trait")).alias("name"), *FIELDS).where("name is not null")
    known = keyed.join(earlier.select("id", "IRI"), "id", "left")
    # an earlier term counts only if it carries the name
    own = names.join(sizes, "name").withColumn("own", F.col("IRI"))
    known = known.join(own, ["name", "IRI"], "left").select("id", "name", *FIELDS, "own", "candidates")
    # read three times: for the votes, for the records that keep their term and for the others
    known = known.persist(StorageLevel.MEMORY_AND_DISK)

    votes = known.where("own is not null").groupBy("name", *FIELDS, F.col("own").alias("IRI")).agg(F.count("*").alias("alike"))
    votes = votes.persist(StorageLevel.MEMORY_AND_DISK)
    in_general = votes.groupBy("name", "IRI").agg(F.sum("alike").alias("general"))

    # one answer for each name and one for each name with its fields: records never meet all terms of their name
    general = (-F.coalesce("general", F.lit(0))).alias("general")
    usual = names.join(in_general, ["name", "IRI"], "left").groupBy("name")
    usual = usual.agg(F.count("*").alias("candidates"), F.min(F.struct(general, "IRI")).alias("usual"))
    alike = votes.join(in_general, ["name", "IRI"]).groupBy("name", *FIELDS)
    alike = alike.agg(F.min(F.struct((-F.col("alike")).alias("alike"), general, "IRI")).alias("best"))

    # only records without a term of their own are moved on to the answers
    named = known.where("own is null").drop("candidates").join(usual, "name")
    agree = named.name == alike.name
    for c in FIELDS:
        agree = agree & named[c].eqNullSafe(alike[c])
    others = named.join(alike, agree, "left").select("id", "candidates", F.coalesce("best.IRI", "usual.IRI").alias("IRI"))
    return known.where("own is not null").select("id", "candidates", F.col("own").alias("IRI")).unionByName(others)


def choose_among_equal_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The term of every current record whose trait names one or more terms, learned from the mapper's previous release."""
    inp = Inputs(spark, folder)
    records = R.current_records(inp.study_records, (*R.CURRENT_COLUMNS, *FIELDS))
    previous = M.best_iris(read_table(spark, folder, "previous_trait_mappings"), 0.0)
    earlier = previous.select(F.col("SourceTermID").alias("id"), F.col("MappedTermIRI").alias("IRI"))
    return choose_terms(records, candidate_terms(inp), earlier)
