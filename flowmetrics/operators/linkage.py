"""Squads linked to the projects whose names are most like theirs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pieces(name: Column, size: int = 3) -> Column:
    """Distinct runs of neighbouring letters and digits, whatever their case or the signs between."""
    plain = F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "")
    starts = F.when(F.length(plain) >= size, F.sequence(F.lit(1), F.length(plain) - size + 1))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(plain, i, F.lit(size))))


def name_likeness(squads: DataFrame, projects: DataFrame) -> DataFrame:
    """Squads and projects that share a piece of their names: how much of the squad's name
    the project's covers, rare pieces weighing more. Only names with a piece in common meet."""
    names = squads.select(F.lit("squad").alias("kind"), F.col("squad").alias("id"), F.col("squad").alias("name")).unionByName(
        projects.select(F.lit("project").alias("kind"), F.col("project_id").alias("id"), F.col("project_name").alias("name")))
    pieces = names.select("kind", "id", F.explode(_pieces(F.col("name"))).alias("piece"))
    weights = pieces.groupBy("piece").agg(F.log(names.agg(F.count(F.lit(1))).scalar() / F.count(F.lit(1))).alias("weight"))
    weighed = pieces.join(weights, "piece")
    squad = weighed.where("kind = 'squad'").select(F.col("id").alias("squad"), "piece", "weight")
    project = pieces.where("kind = 'project'").select(F.col("id").alias("project_id"), "piece")
    whole = squad.groupBy("squad").agg(F.sum("weight").alias("whole"))
    shared = squad.join(project, "piece").groupBy("squad", "project_id").agg(F.sum("weight").alias("shared"))
    return shared.join(whole, "squad").where("whole > 0").select(
        "squad", "project_id", F.round(F.col("shared") / F.col("whole"), 6).alias("likeness"))


def link_one_to_one(pairs: DataFrame, left: str, right: str, score: str) -> DataFrame:
    """The pairs that remain when the best pair of all is linked, then the best whose sides
    are both free, and so on; equal scores go by ``left``, then ``right``.

    A pair that is the best for both of its sides is linked whatever else happens, so
    each round links all such pairs at once. Rounds are written to the checkpoint folder.
    """
    order = [F.desc(score), left, right]
    links, free = None, pairs.checkpoint()
    while not free.isEmpty():
        best = lambda side: F.row_number().over(Window.partitionBy(side).orderBy(*order))
        chosen = free.withColumns({"_l": best(left), "_r": best(right)}).where("_l = 1 AND _r = 1").drop("_l", "_r").checkpoint()
        links = chosen if links is None else links.unionByName(chosen)
        free = free.join(chosen.select(left), left, "left_anti").join(chosen.select(right), right, "left_anti").checkpoint()
    return pairs.where("false") if links is None else links


def squad_project_link(squads: DataFrame, projects: DataFrame, least: float = 0.5) -> DataFrame:
    """Every squad with the one project whose name is most like its own, if any is alike
    enough; no project goes to two squads."""
    pairs = name_likeness(squads, projects).where(F.col("likeness") >= least)
    links = link_one_to_one(pairs, "squad", "project_id", "likeness")
    return squads.select("squad").join(links, "squad", "left").join(
        projects.select("project_id", "project_key"), "project_id", "left").select(
        "squad", "project_id", "project_key", "likeness")
