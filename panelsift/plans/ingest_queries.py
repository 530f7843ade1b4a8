"""Queries over a folder of tables: ingest, current energies and edges.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame built from
the stored tables, so the whole chain is one Catalyst plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelsift.operators import edges as E
from panelsift.operators import energies as N
from panelsift.operators import ingest as I
from panelsift.session import scratch_path
from panelsift.sources.sinks import store_table
from panelsift.sources.stored import StagedJob, VersionedTable, job_folder
from panelsift.sources.tables import Tables, table_path

FLAGSHIP_PANEL = 10000007


def load_current_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return I.current_candidates(Tables(spark, folder).primer_candidates)


def load_valid_score_rows(spark: SparkSession, folder: str) -> DataFrame:
    return I.valid_score_rows(Tables(spark, folder).dimer_scores)


def load_current_energies(spark: SparkSession, folder: str) -> DataFrame:
    """The current energies; the first call stores them for all later ones over the same tables."""
    reports = Tables(spark, folder).dimer_scores
    job = _job(spark, "pair-energies", folder, "dimer_scores", "primer_candidates")
    return N.current_pair_energies(
        I.parsed_score_rows(reports), load_current_candidates(spark, folder), lambda table, name: job.table(name, lambda: table), reports.count()
    )


def load_edges(spark: SparkSession, folder: str) -> DataFrame:
    return N.symmetric_edges(load_current_energies(spark, folder))


def load_primer_stats(spark: SparkSession, folder: str) -> DataFrame:
    return E.primer_stats(load_edges(spark, folder))


def load_valid_primers(spark: SparkSession, folder: str) -> DataFrame:
    return E.valid_primers(load_primer_stats(spark, folder))


def load_valid_edges(spark: SparkSession, folder: str) -> DataFrame:
    energies = load_current_energies(spark, folder)
    valid = E.valid_primers(E.primer_stats(N.symmetric_edges(energies)))
    return N.symmetric_edges(E.induced_edges(energies, valid))


def _job(spark: SparkSession, name: str, folder: str, *tables: str) -> StagedJob:
    return StagedJob(spark, job_folder(spark, name, [table_path(folder, table) for table in tables]))


def ingest_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Current candidate table, stored by panel: latest valid upload per primer; invalid rows go to a quarantine table."""
    uploads = Tables(spark, folder).primer_candidates
    job = _job(spark, "candidates", folder, "primer_candidates")
    job.table("quarantine", lambda: I.candidate_quarantine(uploads))
    return job.table("candidates", lambda: I.current_candidates(uploads), ["panel_id"])


def candidate_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded candidate rows that fail validation, with the first failing rule."""
    return I.candidate_quarantine(Tables(spark, folder).primer_candidates)


def candidate_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Primers uploaded with several valid sequences."""
    return I.candidate_revisions(Tables(spark, folder).primer_candidates)


def ingest_dimer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed and validated energy report rows, stored by panel; invalid rows go to a quarantine table."""
    reports = Tables(spark, folder).dimer_scores
    job = _job(spark, "score-rows", folder, "dimer_scores")
    job.table("quarantine", lambda: I.score_quarantine(reports))
    return job.table("score_rows", lambda: I.valid_score_rows(reports), ["panel_id"])


def score_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Energy report rows that cannot be parsed or carry no energy."""
    return I.score_quarantine(Tables(spark, folder).dimer_scores)


def energy_table(spark: SparkSession, path: str) -> VersionedTable:
    """The stored table of current pair energies at ``path``: one row per pair, the latest score wins."""
    return VersionedTable(spark, path, N.EDGE, N.latest_per_pair)


def current_pair_energies(spark: SparkSession, folder: str) -> DataFrame:
    """One current energy per unordered pair of current candidates, merged into the stored energy table."""
    job = _job(spark, "energies", folder, "dimer_scores", "primer_candidates")
    return energy_table(spark, job.folder).merge(load_current_energies(spark, folder))


def self_energies(spark: SparkSession, folder: str) -> DataFrame:
    """Latest self-binding energy per current candidate."""
    return N.self_energies(load_valid_score_rows(spark, folder), load_current_candidates(spark, folder))


def symmetric_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Current energies in both orientations, stored by panel."""
    return store_table(load_edges(spark, folder), scratch_path(spark, "edges"))


def lookup_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The pair 1|LEFT|0 and 1|RIGHT|1 of the flagship panel in both orientations."""
    # Nothing is stored for one pair: its key goes down to the reports.
    rows = N.latest_per_pair(N.pair_rows(I.parsed_score_rows(Tables(spark, folder).dimer_scores)))
    edges = N.symmetric_edges(N.keep_known_ends(rows, load_current_candidates(spark, folder)))
    return N.lookup_pair(
        edges, FLAGSHIP_PANEL, N.parse_name_literal("1|LEFT|0"), N.parse_name_literal("1|RIGHT|1")
    )


def score_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs scored at several times and how far their energy moved."""
    return N.score_revisions(load_valid_score_rows(spark, folder), load_current_candidates(spark, folder))


def late_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs that arrived after a newer run of their panel."""
    rows = I.parsed_score_rows(Tables(spark, folder).dimer_scores)
    return N.late_runs(rows, load_current_candidates(spark, folder), load_current_energies(spark, folder))


def run_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage of each scoring run against its panel's candidate pairs."""
    rows = I.parsed_score_rows(Tables(spark, folder).dimer_scores)
    return N.run_completeness(rows, load_current_candidates(spark, folder))


def unknown_primer_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Primers named in reports that are not current candidates."""
    return N.unknown_primer_scores(load_valid_score_rows(spark, folder), load_current_candidates(spark, folder))


def stale_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Current energies older than a primer's latest upload."""
    return N.stale_scores(load_current_energies(spark, folder), load_current_candidates(spark, folder))


def unscored_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate pairs still waiting for an energy."""
    return N.unscored_pairs(load_current_candidates(spark, folder), load_current_energies(spark, folder))


def approx_distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct scored pairs per panel."""
    return N.approx_distinct_pairs(load_valid_score_rows(spark, folder))


def primer_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-primer interaction statistics."""
    return load_primer_stats(spark, folder)


def valid_primers(spark: SparkSession, folder: str) -> DataFrame:
    """Primers that pass the hard filter (mean energy at least -7)."""
    return load_valid_primers(spark, folder)


def valid_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges between two valid primers, stored by panel, once per pair, beside the valid primers themselves."""
    energies = load_current_energies(spark, folder)
    job = _job(spark, "valid-edges", folder, "dimer_scores", "primer_candidates")
    primers = job.table("primers", lambda: E.valid_primers(E.primer_stats(N.symmetric_edges(energies))), ["panel_id"])
    pairs = job.table("pairs", lambda: E.induced_edges(energies, primers).select(*E.EDGE_COLUMNS), ["panel_id"])
    return N.symmetric_edges(pairs)


def worst_per_primer(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid primer's lowest-energy valid edges."""
    return E.worst_per_primer(load_valid_edges(spark, folder))


def worst_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Each slot's lowest-energy valid edges."""
    return E.worst_per_slot(load_valid_edges(spark, folder))


def sample_worst_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    """One repeatable random worst edge per slot (seed 42)."""
    return E.sample_per_slot(E.worst_per_slot(load_valid_edges(spark, folder)), seed=42)


def drop_side(spark: SparkSession, folder: str) -> DataFrame:
    """Which end of each valid edge the rank rule drops."""
    return E.drop_side(load_valid_edges(spark, folder), seed=42)
