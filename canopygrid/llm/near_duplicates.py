"""Groups of nearly equal documents, by b-bit MinHash.

Documents that share a band of minima are candidates. Their packed signatures rule out most false
ones, and every link is confirmed on the full shingle sets. Pairs never become rows: candidates are
brought together in *panels* of bounded size, and a panel reports one link for each member.

1. Documents with equal sets are reduced to one.
2. Each joins the panel of the lowest id among the similar leaders of its buckets. This settles
   nearly all candidates, in linear time even for a huge group of near copies.
3. Buckets that still span several groups are cut into blocks. Every block outside the bucket's main
   group meets every other block, and the members with a similar partner there form a panel.

A passage that many documents share would make huge buckets of documents that are no copies at all.
So before step 3, the shingles in large buckets are counted, and a document leaves them if too few
of its own occur in any other group. That takes linear time and loses no link.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from canopygrid.llm.documents import (
    drop_null_ids,
    split_by_candidate_ids,
    small_batches,
    stored,
    materialise_with_cleanup,
    text_hash,
    select_texts,
)
from canopygrid.llm.graph import connected_components, local_connected_components
from canopygrid.llm.signatures import SKETCH_SCHEMA, MinHash, meets_jaccard_threshold
from canopygrid.llm.texts import Batches, groups, slice_batches
from canopygrid.session import register_pickle_by_value, spread

register_pickle_by_value(__name__)

# Towards the size of a panel, a document counts once for every so many shingles.
_SHINGLES_PER_SLOT = 1000


def near_duplicate_groups(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    minhash: MinHash = MinHash(),
    panel_size: int = 512,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Words are parted by ASCII white space, with A-Z in lower case. A text with fewer words than a
    shingle is one shingle; a null or blank text has none and is linked with nothing. ``panel_size``
    bounds the memory of a task and doesn't change the result.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id that links
    lead to), ``kept`` (whether that is its own) and ``text_hash``. Of rows that share an id, the
    one with the least such hash stands for all. Rows without an id are left out.
    """
    search = _CandidateSearch(_CandidateVerifier(minhash, threshold), panel_size)
    with small_batches(docs.sparkSession):
        return materialise_with_cleanup(
            docs.sparkSession, lambda: search.components(select_texts(docs))
        )


def drop_near_duplicates(docs: DataFrame, *, threshold: float = 0.8) -> DataFrame:
    """Keep one row, with all its columns, of each of the ``near_duplicate_groups``."""
    grouped = near_duplicate_groups(docs, threshold=threshold)
    shared_ids = (
        select_texts(docs)
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    losing_rows = stored(grouped.filter("NOT kept").select("doc_id").union(shared_ids))
    doubtful, clear = split_by_candidate_ids(drop_null_ids(docs), losing_rows)
    key = ["doc_id", "text_hash"]
    rows = doubtful.select(
        "doc_id", text_hash().alias("text_hash"), struct("*").alias("row")
    )
    kept = rows.join(grouped.filter("kept"), key, "left_semi").dropDuplicates(key)
    return clear.union(kept.select("row.*"))


def _min_row_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the least ``order`` for each key. Rows that tie must be equal."""
    others = rows.drop(key).columns
    return rows.groupBy(key).agg(*(min_by(name, order).alias(name) for name in others))


@dataclass(frozen=True)
class _CandidateSearch:
    """The joins and groupings that bring candidates together."""

    judge: _CandidateVerifier
    panel_size: int

    def components(self, texts: DataFrame) -> DataFrame:
        """The rows of ``near_duplicate_groups``."""
        sketches = stored(texts.mapInArrow(self.judge.minhash.sketch, SKETCH_SCHEMA))
        sketches = _min_row_per_key(sketches, "doc_id", "text_hash")
        distinct = stored(
            _min_row_per_key(sketches.filter("n_shingles > 0"), "fingerprint", "doc_id")
        )
        roots = self.roots(distinct, texts)
        components = distinct.join(roots, col("doc_id") == col("node"), "left").select(
            "fingerprint", coalesce("root", "doc_id").alias("root")
        )
        return sketches.join(components, "fingerprint", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "coalesce(root, doc_id) = doc_id AS kept",
            "text_hash",
        )

    def roots(self, sketches: DataFrame, texts: DataFrame) -> DataFrame:
        """For documents with different sets, each ``node`` that is linked to a lower ``root``."""
        filed = sketches.select("doc_id", explode("buckets").alias("bucket"))
        buckets = filed.groupBy("bucket").agg(
            F.min("doc_id").alias("leader"), count("*").alias("n_members")
        )
        members = stored(filed.join(stored(buckets.filter("n_members > 1")), "bucket"))
        seats = ceil(col("n_shingles") / _SHINGLES_PER_SLOT).alias("seats")
        texts, _ = split_by_candidate_ids(texts, members)
        suspects = stored(
            sketches.join(members.select("doc_id").distinct(), "doc_id")
            .join(texts, ["doc_id", "text_hash"])
            .dropDuplicates(["doc_id", "text_hash"])
            .select("doc_id", "signature", seats, "text")
        )

        seated = self._seat_with_leaders(members, suspects)
        panels = seated.selectExpr(
            "panel", "explode(array(doc_id, leader)) AS doc_id"
        ).distinct()
        texts = suspects.select("doc_id", "text")
        links = stored(self._confirmed_links(panels, texts))

        # Documents with the same root are in one group, though a group may still have several.
        roots = links.groupBy(col("node").alias("doc_id")).agg(
            F.min("root").alias("root")
        )
        suspects = (
            suspects.join(seated.drop("leader"), "doc_id", "left")
            .join(roots, "doc_id", "left")
            .withColumn(
                "panel", coalesce("panel", _comparison_group_id(col("doc_id"), lit(0)))
            )
            .withColumn("root", coalesce("root", "doc_id"))
        )
        remaining = self._thinned(members, suspects).join(
            suspects.drop("text"), "doc_id"
        )
        panels = self._remaining_panels(stored(remaining))
        return connected_components(links.union(self._confirmed_links(panels, texts)))

    def _seat_with_leaders(self, members: DataFrame, suspects: DataFrame) -> DataFrame:
        """``doc_id``, its lowest similar ``leader``, and that leader's ``panel`` which it joins."""
        led = suspects.selectExpr("doc_id AS leader", "signature AS leader_signature")
        candidates = (
            members.filter("doc_id != leader")
            .select("doc_id", "leader")
            .distinct()
            .join(suspects.drop("text"), "doc_id")
            .join(led, "leader")
        )
        schema = "doc_id long, seats long, leader long"
        similar = candidates.mapInArrow(self.judge.like_leader, schema)
        followers = stored(
            similar.groupBy("doc_id", "seats").agg(F.min("leader").alias("leader"))
        )
        sizes = stored(
            followers.groupBy("leader").agg(self._blocks(F.sum("seats")).alias("n"))
        )
        panel = _comparison_group_id(
            col("leader"), pmod(xxhash64("doc_id"), "n")
        ).alias("panel")
        return followers.join(sizes, "leader").select("doc_id", "leader", panel)

    def _thinned(self, members: DataFrame, suspects: DataFrame) -> DataFrame:
        """The members, except those of large buckets who share too little with other groups."""
        is_crowded = col("n_members") > self.panel_size
        crowd = members.filter(is_crowded).select("doc_id", "bucket")
        texts = suspects.join(crowd.select("doc_id").distinct(), "doc_id")
        schema = "doc_id long, root long, size long, shingle long"
        shingles = texts.select("doc_id", "root", "text").mapInArrow(
            self.judge.shingles, schema
        )
        holders = shingles.groupBy("shingle").agg(
            expr("min(root) < max(root) AS is_shared")
        )
        shared = stored(holders.filter("is_shared").select("shingle"))
        counts = shingles.join(shared, "shingle").groupBy("doc_id", "size").count()
        linkable = counts.filter(col("count") / col("size") >= self.judge.threshold)
        others = members.filter(~is_crowded).select(*crowd.columns)
        return others.union(crowd.join(linkable, "doc_id", "left_semi"))

    def _remaining_panels(self, members: DataFrame) -> DataFrame:
        """Panels for all similar candidates that are in different groups and haven't yet met."""
        meetings = (
            self._in_open_buckets(members)
            .selectExpr(
                "*",
                "IF(root = main, n_other + pmod(xxhash64(doc_id), n_main),"
                " pmod(xxhash64(doc_id), n_other)) AS block",
                "explode(sequence(0, n_other - 1 + IF(root = main, 0, n_main))) AS other",
            )
            .selectExpr(
                "xxhash64(bucket, least(block, other), greatest(block, other)) AS meeting",
                "block <= other AS is_first",
                "block >= other AS is_second",
                *("doc_id", "signature", "panel", "root"),
            )
        )
        in_order = spread(meetings, "meeting").sortWithinPartitions("meeting")
        return in_order.mapInArrow(
            self.judge.meet, "panel long, doc_id long"
        ).distinct()

    def _in_open_buckets(self, members: DataFrame) -> DataFrame:
        """The members of unsettled buckets, with their ``main`` group and numbers of blocks."""
        by_group = members.groupBy("bucket", "root").agg(
            F.sum("seats").alias("seats"),
            F.min("panel").alias("low"),
            F.max("panel").alias("high"),
        )
        buckets = by_group.groupBy("bucket").agg(
            expr("count(*) > 1 AND min(low) != max(high) AS is_open"),
            F.sum("seats").alias("seats"),
            F.max(struct("seats", "root")).alias("main"),
        )
        # A main group gets blocks of its own, which needn't meet each other, once it fills one.
        is_large = col("main.seats") >= self.panel_size
        main_seats = when(is_large, col("main.seats")).otherwise(0)
        blocks = buckets.filter("is_open").select(
            "bucket",
            when(is_large, col("main.root")).alias("main"),
            self._blocks(col("seats") - main_seats).alias("n_other"),
            self._blocks(main_seats).alias("n_main"),
        )
        return members.join(stored(blocks), "bucket")

    def _confirmed_links(self, panels: DataFrame, texts: DataFrame) -> DataFrame:
        in_order = spread(panels.join(texts, "doc_id"), "panel").sortWithinPartitions(
            "panel"
        )
        return in_order.mapInArrow(self.judge.confirm, "node long, root long")

    def _blocks(self, seats: Column) -> Column:
        return ceil(seats / self.panel_size)


@dataclass(frozen=True)
class _CandidateVerifier:
    """The steps that run inside tasks."""

    minhash: MinHash
    threshold: float

    @functools.cached_property
    def _least_estimate(self) -> float:
        return self.minhash.least_estimate(self.threshold)

    def like_leader(self, batches: Batches) -> Batches:
        """The candidates whose signature is close enough to their leader's."""
        for batch in batches:
            own, leaders = map(
                self.minhash.unpack, (batch["signature"], batch["leader_signature"])
            )
            is_similar = self.minhash.similarity(own, leaders) >= self._least_estimate
            yield batch.select(["doc_id", "seats", "leader"]).filter(is_similar)

    def shingles(self, batches: Batches) -> Batches:
        """One row for each ``shingle`` of each text, with the ``size`` of its set."""
        for batch in slice_batches(batches):
            sets = self.minhash.shingle_sets(batch["text"])
            sizes = np.array([len(shingles) for shingles in sets])
            rows = batch.drop_columns("text").append_column("size", pa.array(sizes))
            rows = rows.take(np.repeat(np.arange(len(sets)), sizes))
            yield rows.append_column(
                "shingle", pa.array(np.concatenate(sets).view(np.int64))
            )

    def meet(self, batches: Batches) -> Batches:
        """For each meeting of two blocks, a panel of those with a new, similar partner there."""
        for meeting in groups(batches, "meeting"):
            first, second = (
                np.flatnonzero(meeting[side]) for side in ("is_first", "is_second")
            )
            doc_id, panel, root = (
                meeting[name].to_numpy() for name in ("doc_id", "panel", "root")
            )
            signatures = self.minhash.unpack(meeting["signature"])
            estimates = self.minhash.similarity(
                signatures[first, None], signatures[second]
            )
            is_new = (panel[first, None] != panel[second]) & (
                root[first, None] != root[second]
            )
            pairs = is_new & (estimates >= self._least_estimate)
            found = np.union1d(
                doc_id[first[pairs.any(axis=1)]], doc_id[second[pairs.any(axis=0)]]
            )
            if len(found):
                # Named after its members, a panel that several bands call for sits only once.
                name = xxhash.xxh3_64_intdigest(found) >> 1
                yield pa.record_batch(
                    {"panel": np.full(len(found), name), "doc_id": found}
                )

    def confirm(self, batches: Batches) -> Batches:
        """Compare the full sets in each panel, and link members to the lowest id they reach."""
        for panel in groups(batches, "panel"):
            linked = meets_jaccard_threshold(
                self.minhash.shingle_sets(panel["text"]), self.threshold
            )
            node = panel["doc_id"].to_numpy()
            root = local_connected_components(node, *np.nonzero(np.triu(linked, 1)))
            yield pa.record_batch({"node": node, "root": root}).filter(root < node)


def _comparison_group_id(leader: Column, number: Column) -> Column:
    return xxhash64(leader, number.cast("long"))
