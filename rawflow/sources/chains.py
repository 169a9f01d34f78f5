"""Walking the chains of landed pages.

Each scope's pages form a linked list: a page's `next` link names the following page number.
The walk starts at page 1 and stops at a null or empty `next` (complete), at a body without a
`next` key, at a link to a page with no valid landing, or when a page comes round again.

Pointer chasing is done with pointer doubling (list ranking), so the work is spread over the
cluster however long a single chain is: round k joins every page with the page 2**k steps
ahead, so a chain of L pages needs about log2(L) joins of the small per-page metadata.  The
visit order is then unfolded from page 1 in the same number of joins, giving each reached page
its first position and the number of records before it.  No scope is ever gathered into one
task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawflow.functions.long_numbers import mark_long_numbers, unmark_long_numbers

from rawflow.session import cut_lineage
from rawflow.sources.landed import choose_landings, landing_meta


@dataclass
class ChainWalk:
    """Result of walking every scope's chain.

    visits: one row per reached page (scope_id, page_no, page_id, n_records, step, records_before)
    scopes: one row per scope with a page 1 (scope_id, status, pages_walked, records, declared,
            last_page_no, resume_page_no, resume_url)
    """

    visits: DataFrame
    scopes: DataFrame


def chain_nodes(pages: DataFrame) -> DataFrame:
    """Chosen landing per scope page, with its link kind: `end`, `nokey`, `missing` or `link`."""
    # stored before it meets itself in the join, so that bodies are parsed once
    chosen = cut_lineage(choose_landings(landing_meta(pages)).select(
        "scope_id", "page_no", "page_id", "n_records", "declared", "has_next_key", "next_url",
        "next_page"))
    targets = chosen.select("scope_id", F.col("page_no").alias("next_page"),
                            F.lit(True).alias("_target"))
    kind = (
        F.when(~F.col("has_next_key"), F.lit("nokey"))
        .when(F.col("next_url").isNull() | (F.col("next_url") == F.lit("")), F.lit("end"))
        .when(F.col("_target").isNull(), F.lit("missing"))
        .otherwise(F.lit("link"))
    )
    return chosen.join(targets, ["scope_id", "next_page"], "left").withColumn("kind", kind).drop(
        "_target")


def _jump_tables(nodes: DataFrame) -> list[DataFrame]:
    """Level-k tables: for each page, the page reached after up to 2**k steps (stopping at a
    chain end), the steps taken and the records of the pages left behind."""
    term = nodes.select("scope_id", F.col("page_no").alias("hop"),
                        (F.col("kind") != F.lit("link")).alias("done"))
    j0 = (
        nodes.select(
            "scope_id", "page_no",
            F.when(F.col("kind") == "link", F.col("next_page")).otherwise(F.col("page_no"))
            .alias("hop"),
            F.when(F.col("kind") == "link", F.lit(1)).otherwise(F.lit(0)).cast("long")
            .alias("steps"),
            F.when(F.col("kind") == "link", F.col("n_records")).otherwise(F.lit(0)).cast("long")
            .alias("wsum"),
        )
        .join(term, ["scope_id", "hop"], "left")
        .select("scope_id", "page_no", "hop", "steps", "wsum", "done")
    )
    level = cut_lineage(j0)
    longest = nodes.groupBy("scope_id").count().agg(F.max("count")).first()[0] or 0
    levels = [level]
    span = 1
    while span < longest:
        if level.where(~F.col("done")).limit(1).count() == 0:
            break
        a = level.alias("a")
        b = level.alias("b")
        moved = (
            a.where(~F.col("a.done"))
            .join(b, (F.col("a.scope_id") == F.col("b.scope_id"))
                  & (F.col("a.hop") == F.col("b.page_no")))
            .select(F.col("a.scope_id"), F.col("a.page_no"), F.col("b.hop"),
                    (F.col("a.steps") + F.col("b.steps")).alias("steps"),
                    (F.col("a.wsum") + F.col("b.wsum")).alias("wsum"),
                    F.col("b.done"))
        )
        level = cut_lineage(level.where(F.col("done")).unionByName(moved))
        levels.append(level)
        span *= 2
    return levels


def walk_chains(pages: DataFrame) -> ChainWalk:
    """Walk every scope's chain from page 1 (see the module docstring)."""
    nodes = cut_lineage(chain_nodes(pages))
    levels = _jump_tables(nodes)
    frontier = nodes.where(F.col("page_no") == 1).select(
        "scope_id", F.col("page_no").alias("node"), F.lit(0).cast("long").alias("step"),
        F.lit(0).cast("long").alias("before"))
    for level in reversed(levels):
        j = level.select("scope_id", F.col("page_no").alias("node"), F.col("hop").alias("_hop"),
                         F.col("steps").alias("_steps"), F.col("wsum").alias("_wsum"))
        child = F.struct(F.col("_hop").alias("node"),
                         (F.col("step") + F.col("_steps")).alias("step"),
                         (F.col("before") + F.col("_wsum")).alias("before"))
        me = F.struct(F.col("node"), F.col("step"), F.col("before"))
        frontier = (
            frontier.join(j, ["scope_id", "node"], "left")
            .select("scope_id", F.explode(
                F.when(F.col("_steps") > 0, F.array(me, child)).otherwise(F.array(me))).alias("x"))
            # a page reached twice leads to the same pages both times: its first visit is enough,
            # and cycles never make more rows than there are pages
            .groupBy("scope_id", F.col("x.node").alias("node"))
            .agg(F.min(F.struct("x.step", "x.before")).alias("f"))
            .select("scope_id", "node", "f.step", "f.before")
        )
    first = frontier.select("scope_id", F.col("node").alias("page_no"), "step",
                            F.col("before").alias("records_before"))
    visits = cut_lineage(
        first.join(nodes, ["scope_id", "page_no"]).select(
            "scope_id", "page_no", "page_id", "n_records", "step", "records_before", "kind",
            "next_page", "next_url", "declared")
    )
    last = F.max(F.struct("step", "page_no", "kind", "next_page", "next_url"))
    scopes = (
        visits.groupBy("scope_id")
        .agg(F.count(F.lit(1)).cast("int").alias("pages_walked"),
             F.sum("n_records").cast("bigint").alias("records"),
             F.max(F.when(F.col("page_no") == 1, F.col("declared"))).alias("declared"),
             last.alias("_last"))
        .select("scope_id",
                F.when(F.col("_last.kind") == "end", "complete")
                .when(F.col("_last.kind") == "nokey", "missing_next_key")
                .when(F.col("_last.kind") == "missing", "missing_link")
                .otherwise("cycle").alias("status"),
                "pages_walked", "records", "declared",
                F.col("_last.page_no").alias("last_page_no"),
                F.when(F.col("_last.kind") == "missing", F.col("_last.next_page"))
                .alias("resume_page_no"),
                F.when(F.col("_last.kind") == "missing", F.col("_last.next_url"))
                .alias("resume_url"))
    )
    return ChainWalk(visits=visits.drop("kind", "next_page", "next_url", "declared"),
                     scopes=scopes)


def page_chain_integrity(scopes: DataFrame, pages: DataFrame,
                         walk: ChainWalk | None = None) -> DataFrame:
    """A verdict per requested scope: `no_parameter`, `no_first_page`, `missing_link`,
    `missing_next_key`, `cycle` or `complete`, with the pages and records reached."""
    walk = walk or walk_chains(pages)
    s = scopes.select("scope_id", "code_parametre").join(walk.scopes, "scope_id", "left")
    status = (
        F.when(F.col("code_parametre").isNull(), F.lit("no_parameter"))
        .when(F.col("status").isNull(), F.lit("no_first_page"))
        .otherwise(F.col("status"))
    )
    return s.select(
        "scope_id", status.alias("status"),
        F.coalesce("pages_walked", F.lit(0)).cast("int").alias("pages_walked"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        "declared", F.col("last_page_no").cast("int").alias("last_page_no"),
    )


def complete_visits(scopes: DataFrame, walk: ChainWalk) -> DataFrame:
    """Reached pages of requested scopes (non-null parameter) whose chain is complete."""
    ok = (
        scopes.where(F.col("code_parametre").isNotNull()).select("scope_id")
        .join(walk.scopes.where(F.col("status") == "complete").select("scope_id"), "scope_id")
    )
    return walk.visits.join(ok, "scope_id", "left_semi")


def resume_incomplete_scopes(scopes: DataFrame, pages: DataFrame,
                             walk: ChainWalk | None = None) -> DataFrame:
    """For each unfinished scope, the page to fetch next and its URL."""
    walk = walk or walk_chains(pages)
    s = scopes.where(F.col("code_parametre").isNotNull()).select(
        "scope_id", "code_commune", "code_parametre")
    first_url = (
        pages.where(F.col("page_no") == 1)
        .groupBy("scope_id")
        .agg(F.max(F.struct("fetched_at", "page_id", "request_url")).alias("_u"))
        .select("scope_id", F.col("_u.request_url").alias("_first_url"))
    )
    j = s.join(walk.scopes, "scope_id", "left").join(first_url, "scope_id", "left")
    no_first = F.col("status").isNull()
    return (
        j.where(no_first | (F.col("status") == "missing_link"))
        .select("scope_id", "code_commune", "code_parametre",
                F.when(no_first, F.lit(1)).otherwise(F.col("resume_page_no")).cast("int")
                .alias("resume_page_no"),
                F.when(no_first, F.col("_first_url")).otherwise(F.col("resume_url"))
                .alias("resume_url"))
    )


def _visited_records(pages: DataFrame, visits: DataFrame) -> DataFrame:
    """Records of the visited landings as JSON text, with their position across the chain (`seq`)."""
    from rawflow.sources.landed import parse_landings
    chosen = (pages.join(visits.select("page_id", "records_before"), "page_id")
              .withColumn("body", mark_long_numbers("body")))
    p = parse_landings(chosen).where(F.col("valid"))
    return p.select("scope_id", "page_no", "records_before",
                    F.posexplode("_data").alias("pos", "rec")).select(
        "scope_id", "page_no", "pos",
        (F.col("records_before") + F.col("pos") + 1).cast("bigint").alias("seq"),
        unmark_long_numbers(F.to_json("rec")).alias("record"))


def paged_scan(scopes: DataFrame, pages: DataFrame, walk: ChainWalk | None = None) -> DataFrame:
    """Records of every complete chain in arrival order: page order along the chain, then
    position in the page's data.  Incomplete chains give no rows (see page_chain_integrity)."""
    walk = walk or walk_chains(pages)
    recs = _visited_records(pages, complete_visits(scopes, walk))
    return recs.select("scope_id", "page_no", "pos", "seq", "record")


def preview_rows(scopes: DataFrame, pages: DataFrame, n: int = 5,
                 walk: ChainWalk | None = None) -> DataFrame:
    """The first `n` records of each complete chain.  Only pages that start before record `n`
    are opened."""
    walk = walk or walk_chains(pages)
    visits = complete_visits(scopes, walk).where(F.col("records_before") < n)
    recs = _visited_records(pages, visits).where(F.col("seq") <= n)
    return recs.select("scope_id", F.col("seq").cast("int").alias("seq"), "record")
