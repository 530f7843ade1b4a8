"""Queries over a folder of tables: saved sets, edits, audits, repairs and constraint checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsift.functions.keys import PRIMER
from panelsift.operators import constraints as C
from panelsift.operators import energies as N
from panelsift.operators import repair as R
from panelsift.operators import sets as S
from panelsift.operators.fasta import parse_fasta_records
from panelsift.operators.ingest import parsed_score_rows
from panelsift.plans.ingest_queries import (
    load_current_candidates,
    load_current_energies,
    load_valid_primers,
    load_valid_score_rows,
)
from panelsift.session import materialize, scratch_path
from panelsift.sources.sinks import store_table, write_named_files
from panelsift.sources.tables import Tables


def load_set_members(spark: SparkSession, folder: str) -> DataFrame:
    return S.normalize_set_rows(Tables(spark, folder).panel_sets)


def load_edited_sets(spark: SparkSession, folder: str) -> DataFrame:
    return S.apply_set_edits(load_set_members(spark, folder), Tables(spark, folder).set_edits)


def load_finished_sets(spark: SparkSession, folder: str) -> DataFrame:
    return S.best_per_slot(load_edited_sets(spark, folder))


def load_checks(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    cands = load_current_candidates(spark, folder)
    energies = load_current_energies(spark, folder)
    selfs = N.self_energies(load_valid_score_rows(spark, folder), cands)
    return C.check_constraints(load_finished_sets(spark, folder), energies, selfs, t.panels, t.bound_profiles)


def normalize_set_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Saved sets of both layouts as one clean member table."""
    return load_set_members(spark, folder)


def set_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, doubly filled and unknown slots of each saved set."""
    return S.set_validation(load_set_members(spark, folder), load_current_candidates(spark, folder))


def missing_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Empty slots of each saved set."""
    return S.missing_slots(load_set_members(spark, folder), load_current_candidates(spark, folder))


def single_primer_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Targets of a saved set left with one primer."""
    return S.single_primer_targets(load_set_members(spark, folder))


def gap_options(spark: SparkSession, folder: str) -> DataFrame:
    """Valid primers that could fill each empty slot."""
    missing = S.missing_slots(load_set_members(spark, folder), load_current_candidates(spark, folder))
    return S.gap_options(missing, load_valid_primers(spark, folder))


def apply_set_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Saved sets after hand-typed fill-ins and removals."""
    return load_edited_sets(spark, folder)


def best_per_slot(spark: SparkSession, folder: str) -> DataFrame:
    """Edited sets reduced to one primer per slot (the finished sets)."""
    return load_finished_sets(spark, folder)


def ineffective_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Hand edits that change nothing or cannot apply."""
    return S.ineffective_edits(
        Tables(spark, folder).set_edits, load_set_members(spark, folder), load_current_candidates(spark, folder)
    )


def audit_set(spark: SparkSession, folder: str) -> DataFrame:
    """Every known interaction inside each finished set."""
    return R.audit_set(load_finished_sets(spark, folder), load_current_energies(spark, folder))


def set_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs inside each finished set below -8."""
    return R.set_conflicts(R.audit_set(load_finished_sets(spark, folder), load_current_energies(spark, folder)))


def swap_options(spark: SparkSession, folder: str) -> DataFrame:
    """Valid same-slot alternatives for members caught in a conflict."""
    conflicts = R.set_conflicts(R.audit_set(load_finished_sets(spark, folder), load_current_energies(spark, folder)))
    return R.swap_options(conflicts, load_valid_primers(spark, folder))


def evaluate_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Conflict cost of the current member and of each alternative."""
    sets = load_finished_sets(spark, folder)
    energies = load_current_energies(spark, folder)
    options = R.swap_options(R.set_conflicts(R.audit_set(sets, energies)), load_valid_primers(spark, folder))
    return R.evaluate_swaps(options, sets, energies)


def repair_set(spark: SparkSession, folder: str) -> DataFrame:
    """Finished sets after greedy conflict-lowering swaps (at most 10 per set)."""
    out = R.repair_set(
        load_finished_sets(spark, folder), load_current_energies(spark, folder), load_valid_primers(spark, folder)
    )
    return out.select("set_id", "panel_id", "target", "direction", "pair_rank", "swapped")


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Self and cross energy verdicts for every member of each finished set."""
    return load_checks(spark, folder)


def energy_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers, failures and pass flag per set and constraint."""
    return C.energy_summary(load_checks(spark, folder))


def evaluate_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Compare and rank the finished sets of each panel; the summary is stored by panel."""
    summary = C.evaluate_sets(
        load_finished_sets(spark, folder),
        load_current_candidates(spark, folder),
        load_current_energies(spark, folder),
        load_checks(spark, folder),
    )
    return store_table(summary, scratch_path(spark, "set-summary"))


def attach_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Finished sets with sequences and measurements; also written as one CSV file with a header per set."""
    rows = materialize(C.attach_sequences(load_finished_sets(spark, folder), load_current_candidates(spark, folder)))
    order = F.struct("target", "direction", "pair_rank").alias("order")
    path = scratch_path(spark, "set-csv")
    write_named_files(rows.select("*", order), "set_id", ["order"], path, "{}.csv".format, fmt="csv", header=True)
    return rows


def conflicts_since_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Member pairs that reports arriving after the save have made unsafe or safe."""
    tables = Tables(spark, folder)
    sets = tables.panel_sets
    # Pairs of known members have known ends, and repeated rows change no energy, so no other score row is looked up or moved.
    members = S.normalize_set_rows(sets).join(load_current_candidates(spark, folder).select(*PRIMER), PRIMER, "left_semi")
    saved = S.clean_directions(sets).groupBy("set_id", "panel_id").agg(F.max("saved_at").alias("saved_at"))
    return R.conflicts_since_saved(members, saved, N.pair_rows(parsed_score_rows(tables.dimer_scores)))


def edit_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Conflicts that hand edits solved, caused or left in each saved set."""
    before = S.best_per_slot(load_set_members(spark, folder))
    return R.edit_effects(before, load_finished_sets(spark, folder), load_current_energies(spark, folder))


def split_into_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Reaction pools for the targets of each finished set, without strong binding inside a pool."""
    sets = materialize(load_finished_sets(spark, folder))
    return R.split_into_pools(sets, R.set_conflicts(R.audit_set(sets, load_current_energies(spark, folder))))


def evaluate_fasta_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Self and cross binding of the sets in FASTA files, computed from their sequences."""
    return C.evaluate_fasta_sets(parse_fasta_records(Tables(spark, folder).fasta_lines))


def set_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Members added, removed and swapped between every two saved sets of a panel."""
    return S.set_diff(Tables(spark, folder).panel_sets)
