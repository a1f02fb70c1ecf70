"""One preparation run over a folder of input tables.

A :class:`Pipeline` builds each shared step once: the onset windows, the rule audit, the
cohort, the three window extracts, the attributes, the fitted scales and the hourly action
tables. Stored steps are written as Parquet under the session's shared checkpoint folder and
read back, which cuts their lineage.

Every write of a table goes to a new folder, and a pointer names the newest complete one. The
pointer belongs to one state of the step's own input tables, the preset and the package source, so
other inputs or presets never share or overwrite a table. It also holds a digest of the table's
files; a table whose files were changed or lost is built again. The pointer is written last: a run
that stops leaves the earlier version in place. The job that owns a table always writes it, and
other jobs reuse it. Setting the session option ``carepanel.reuseStored`` to ``false`` builds every
step anew and leaves no pointers. Older versions stay until the shared folder is cleared, since results may still read
them.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections import defaultdict
from dataclasses import replace
from functools import cached_property
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepanel.config import Preset, SEPSIS_PRESET
from carepanel.operators import (
    actions, cohort as cohort_ops, features, resample, states, trajectories, windows)
from carepanel.session import store_dir
from carepanel.sources.dictionary import Dictionary, load_dictionary
from carepanel.sources.exports import export_by_item
from carepanel.sources.sinks import (
    files_fingerprint, read_marker, read_stored, write_marker, write_table,
)
from carepanel.sources.tables import Inputs

# The input tables that each stored step is built from.
_COHORT = ("infection_onsets", "stay_hours", "chart_readings", "admission_ages", "icu_stays",
           "patient_info")
_STATES = (*_COHORT, "item_labels")
_ACTIONS = (*_STATES, "infusions", "pressor_doses")
STEP_TABLES = {
    "sepsis_cohort": _COHORT, "cohort_windows": _COHORT, "patient_attributes": _COHORT,
    "attribute_file": _COHORT,
    "window_infusions": (*_STATES, "infusions"), "fluid_interval_rates": (*_STATES, "infusions"),
    "hourly_fluid_actions": (*_STATES, "infusions"),
    "window_pressor_doses": (*_COHORT, "pressor_doses"),
    "pressor_interval_durations": (*_COHORT, "pressor_doses"),
    "hourly_pressor_actions": (*_COHORT, "pressor_doses"),
    "reading_batches": ("chart_readings", "item_labels"), "dictionary_files": ("item_labels",),
    "state_action_trajectories": _ACTIONS,
}


def _code_digest() -> str:
    """Digest of this package's source, so stored steps of other code are not reused."""
    root = Path(__file__).resolve().parent.parent
    digest = hashlib.sha1()
    for f in sorted(root.rglob("*.py")):
        digest.update(f.read_bytes())
    return digest.hexdigest()[:16]


CODE_DIGEST = _code_digest()

# Jobs on several threads of one application build a stored step one at a time; the later
# ones then find it current and read it.
_STEP_LOCKS: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)
_LOCKS_GUARD = threading.Lock()


def _step_lock(path: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _STEP_LOCKS[path]


class Pipeline:
    """Shared steps of one run over ``data_dir``; each property is built at most once.

    ``write`` names the stored tables that this run must write itself, ``"*"`` for all; others
    are reused where they are current. ``store`` overrides the folder for stored steps (default:
    one folder per input folder under ``spark.checkpoint.dir``).
    """

    def __init__(self, spark: SparkSession, data_dir: str, preset: Preset = SEPSIS_PRESET,
                 store: str | None = None, write: str | tuple[str, ...] = ()):
        self.spark = spark
        self.data_dir = data_dir
        self.preset = preset
        self.inputs = Inputs(spark, data_dir)
        self._store = store
        self._write = (write,) if isinstance(write, str) else write
        self._digests: dict[tuple[str, ...], str] = {}
        self._folders: dict[str, str] = {}      # of the versions that this run wrote or read
        self.reuse = spark.conf.get("carepanel.reuseStored", "true").lower() != "false"

    # -- locations -------------------------------------------------------------------
    @property
    def store(self) -> str:
        if self._store is None:
            self._store = store_dir(self.spark, self.data_dir)
        return self._store

    def fingerprint(self, name: str) -> str:
        """Digest of the step's input files, the preset and the package source."""
        tables = tuple(sorted(STEP_TABLES.get(name, _STATES)))
        if tables not in self._digests:
            self._digests[tables] = files_fingerprint(
                self.spark, [f"{self.inputs.data_dir}/{t}.parquet" for t in tables])
        text = f"{CODE_DIGEST}:{self._digests[tables]}:{self.preset!r}"
        return hashlib.sha1(text.encode()).hexdigest()[:20]

    def new_folder(self, name: str) -> str:
        return f"{self.store}/{name}/{uuid.uuid4().hex}"

    def pointer(self, name: str) -> str:
        return f"{self.store}/{name}/newest-{self.fingerprint(name)}"

    def stored(self, name: str) -> str | None:
        """Folder of the newest complete version of ``name``, if its files are as written."""
        text = read_marker(self.spark, self.pointer(name))
        if not text:
            return None
        folder, digest = text.rsplit(" ", 1)
        try:
            return folder if files_fingerprint(self.spark, [folder]) == digest else None
        except AnalysisException:
            return None

    def publish(self, name: str, folder: str) -> None:
        """Make the complete files in ``folder`` the newest version of ``name``."""
        write_marker(self.spark, self.pointer(name),
                     f"{folder} {files_fingerprint(self.spark, [folder])}")

    def reusable(self, name: str) -> str | None:
        if not self.reuse or name in self._write or "*" in self._write:
            return None
        return self.stored(name)

    def save(self, df: DataFrame, name: str, partition_by=None, sort_within=None,
             model: DataFrame | None = None) -> DataFrame:
        """Store ``df`` as a new version of table ``name``, or read the current one.

        ``model`` is stored inside the same version, so that both always belong together.
        """
        def write() -> str:
            folder = self.new_folder(name)
            write_table(df, folder, partition_by, sort_within)
            if model is not None:
                write_table(model, f"{folder}/_model")
            return folder

        if not self.reuse:      # nobody looks for it, so its files need no digest
            self._folders[name] = folder = write()
            return read_stored(self.spark, folder, df)
        with _step_lock(self.pointer(name)):
            folder = self.reusable(name)
            if folder is None:
                folder = write()
                self.publish(name, folder)
            self._folders[name] = folder
            return read_stored(self.spark, folder, df)

    # -- dictionary ------------------------------------------------------------------
    @cached_property
    def dictionary(self) -> Dictionary:
        return load_dictionary(self.inputs.item_labels, self.preset)

    def items_frame(self, items) -> DataFrame:
        return self.dictionary.frame(self.spark, items).select("itemid", "abbr", "ordinal")

    @cached_property
    def state_items(self) -> DataFrame:
        return self.items_frame(self.dictionary.state)

    # -- cohort ----------------------------------------------------------------------
    @cached_property
    def windows(self) -> DataFrame:
        """Windows of every onset row."""
        return windows.anchor_windows(self.inputs.infection_onsets, self.preset)

    @cached_property
    def audit(self) -> DataFrame:
        i = self.inputs
        flags = cohort_ops.rule_flags(i.infection_onsets, self.windows, i.stay_hours,
                                      i.chart_readings, i.admission_ages, i.icu_stays,
                                      i.patient_info, self.preset)
        return cohort_ops.rule_audit(flags)

    @cached_property
    def cohort(self) -> DataFrame:
        """The stored cohort: onset rows passing all six rules."""
        df = cohort_ops.select_cohort(self.inputs.infection_onsets, self.audit)
        return self.save(df, "sepsis_cohort")

    @cached_property
    def cohort_windows(self) -> DataFrame:
        """The windows of cohort stays, built from the stored cohort and stored for all extracts."""
        return self.save(windows.anchor_windows(self.cohort, self.preset), "cohort_windows")

    @cached_property
    def cohort_size(self) -> int:
        return self.cohort.count()

    # -- extracts --------------------------------------------------------------------
    @cached_property
    def window_chart_readings(self) -> DataFrame:
        df = windows.window_chart_readings(self.inputs.chart_readings, self.cohort_windows,
                                           self.dictionary.ids(self.dictionary.state))
        return self.save(df, "window_chart_readings")

    @cached_property
    def window_infusions(self) -> DataFrame:
        df = windows.window_infusions(self.inputs.infusions, self.cohort_windows,
                                      self.dictionary.ids(self.dictionary.action))
        return self.save(df, "window_infusions")

    @cached_property
    def window_pressor_doses(self) -> DataFrame:
        df = windows.window_pressor_doses(self.inputs.pressor_doses, self.cohort_windows)
        return self.save(df, "window_pressor_doses")

    # -- attributes ------------------------------------------------------------------
    @cached_property
    def patient_attributes(self) -> DataFrame:
        i = self.inputs
        raw = features.patient_attributes(i.admission_ages, i.patient_info, i.icu_stays,
                                          self.cohort)
        return self.save(features.encode_attributes(raw), "patient_attributes")

    # -- state features --------------------------------------------------------------
    @cached_property
    def coverage(self) -> DataFrame:
        return features.item_coverage(self.window_chart_readings, self.state_items,
                                      self.cohort)

    @cached_property
    def covered(self) -> DataFrame:
        return features.covered_items(self.coverage, self.preset)

    @cached_property
    def scales(self) -> DataFrame:
        df = features.item_scales(self.window_chart_readings, self.covered, self.preset)
        return self.save(df.coalesce(1), "state_item_scales")

    @cached_property
    def covered_list(self) -> list[tuple[int, str, int]]:
        """(itemid, abbr, ordinal) of the covered items, at most one per dictionary item."""
        rows = self.scales.select("itemid", "abbr", "ordinal").collect()
        return sorted(((int(r.itemid), r.abbr, int(r.ordinal)) for r in rows),
                      key=lambda t: t[2])

    @cached_property
    def scaled_state_readings(self) -> DataFrame:
        df = features.apply_scales(self.window_chart_readings, self.scales, self.preset)
        ordered = df.repartitionByRange("abbr", "charttime")
        return self.save(ordered, "scaled_state_readings", partition_by=["abbr"],
                         sort_within=["abbr", "charttime"])

    def export_items(self) -> str:
        """Folder of per-item CSV exports of the scaled readings, one folder per kept item."""
        name = "item_exports"
        scaled, items = self.scaled_state_readings, [a for _, a, _ in self.covered_list]
        if not self.reuse:
            export_by_item(scaled, folder := self.new_folder(name), items)
            return folder
        with _step_lock(self.pointer(name)):
            folder = self.reusable(name)
            if folder is None:
                folder = self.new_folder(name)
                export_by_item(scaled, folder, items)
                self.publish(name, folder)
        return folder

    # -- hourly states ---------------------------------------------------------------
    @cached_property
    def on_hour_samples(self) -> DataFrame:
        return resample.on_hour_samples(self.scaled_state_readings)

    @cached_property
    def interpolated(self) -> DataFrame:
        return resample.interpolate(self.on_hour_samples)

    @cached_property
    def panel_row_hours(self) -> DataFrame:
        return resample.panel_row_hours(self.on_hour_samples, self.state_items)

    def panel(self, ordered: bool = True) -> DataFrame:
        """Every panel hour with the values of all covered items as one array."""
        return resample.dense_panel(self.interpolated, self.covered_list, ordered)

    def imputed(self, ordered: bool) -> DataFrame:
        return resample.imputed_values(self.panel(ordered), self.covered_list)

    @cached_property
    def hourly_state_panel(self) -> DataFrame:
        return resample.wide_panel(self.panel(), self.covered_list, self.preset)

    # -- actions ---------------------------------------------------------------------
    @cached_property
    def fluid_items(self) -> DataFrame:
        return self.items_frame(self.dictionary.fluids(self.preset))

    @cached_property
    def fluid_interval_rates(self) -> DataFrame:
        df = actions.interval_rates(self.window_infusions, self.fluid_items)
        ordered = df.repartitionByRange("abbr", "starttime")
        return self.save(ordered, "fluid_interval_rates", partition_by=["abbr"],
                         sort_within=["abbr", "starttime"])

    @cached_property
    def pressor_interval_durations(self) -> DataFrame:
        return self.save(actions.interval_durations(self.window_pressor_doses),
                         "pressor_interval_durations")

    @cached_property
    def hourly_fluid_actions(self) -> DataFrame:
        df = actions.hourly_fluid_actions(self.fluid_interval_rates, self.preset)
        return self.save(df, "hourly_fluid_actions")

    @cached_property
    def hourly_pressor_actions(self) -> DataFrame:
        df = actions.hourly_pressor_actions(self.window_pressor_doses, self.preset)
        return self.save(df, "hourly_pressor_actions")

    @cached_property
    def window_fluids(self) -> DataFrame:
        return self.window_infusions.join(
            F.broadcast(self.fluid_items.select("itemid")), "itemid", "left_semi")

    # -- discrete states ---------------------------------------------------------------
    @cached_property
    def feature_vectors(self) -> DataFrame:
        """Panel rows as vectors: covered features without Celsius, gender_n, age_n."""
        df = states.feature_vectors(self.panel(), self.patient_attributes,
                                    self.covered_list, self.preset)
        return self.save(df, "panel_feature_vectors")

    @cached_property
    def used_factors(self) -> DataFrame:
        """Row factors W without components that no row uses; the item factors H are their model."""
        name = "nmf_state_factors"
        if folder := self.reusable(name):
            return self.spark.read.parquet(folder)
        w, h = states.factorise(self.feature_vectors, self.preset, self.new_folder("nmf_passes"),
                                wide=False)
        rows = [(i, [float(x) for x in h[i]]) for i in range(h.shape[0])]
        model = self.spark.createDataFrame(rows, "component int, item_factors array<double>")
        return self.save(w, name, model=model)

    @cached_property
    def state_factors(self) -> DataFrame:
        """Row factors W of the feature matrix, with all components."""
        return states.widened(self.used_factors, self.preset.nmf_rank)

    @cached_property
    def low_rank_factors(self) -> DataFrame:
        """Every panel row as a mix of ``low_rank`` patterns; the patterns are its model."""
        names = [a for _, a, _ in self.covered_list if a != self.preset.celsius]
        names += ["gender_n", "age_n"]
        small = replace(self.preset, nmf_rank=min(self.preset.low_rank, len(names)),
                        nmf_tol=self.preset.low_rank_tol)
        w, h = states.factorise(self.feature_vectors, small, self.new_folder("nmf_passes"))
        patterns = self.spark.createDataFrame(
            [(n, [float(x) for x in column]) for n, column in zip(names, h.T)],
            "feature string, weights array<double>")
        return self.save(states.with_approximation(w, self.feature_vectors, h),
                         "low_rank_state_factors", model=patterns)

    @cached_property
    def state_labels(self) -> DataFrame:
        """k-means cluster of every panel row; the centres are their model, for new rows."""
        name = "kmeans_state_clusters"
        if folder := self.reusable(name):
            self._folders[name] = folder
            return self.spark.read.parquet(folder)
        centres = states.cluster_factors(self.used_factors, self.preset)
        return self.save(states.nearest_clusters(self.used_factors, centres), name,
                         model=states.centres_frame(self.spark, centres))

    @cached_property
    def state_clusters(self) -> DataFrame:
        """Every panel row with all its factors, its cluster and the cluster's centre."""
        labels = states.widened(self.state_labels, self.preset.nmf_rank)
        centres = self.spark.read.parquet(f"{self._folders['kmeans_state_clusters']}/_model")
        return states.with_centroids(labels, centres)

    @cached_property
    def trajectories(self) -> DataFrame:
        """Every panel hour with its state, its doses and the state that follows."""
        df = trajectories.state_action_trajectories(
            self.state_labels.select("stay_id", "hour", F.col("cluster").alias("state")),
            self.hourly_doses, self.patient_attributes)
        return self.save(df, "state_action_trajectories")

    @cached_property
    def hourly_doses(self) -> DataFrame:
        """Every panel hour with its fluid and vasopressor dose and their levels."""
        return trajectories.hourly_doses(
            self.panel_row_hours, actions.hourly_volumes(self.fluid_interval_rates),
            self.hourly_pressor_actions, self.preset)

    # -- whole run -------------------------------------------------------------------
    STORED_OUTPUTS = ("sepsis_cohort", "window_chart_readings", "window_infusions",
                      "window_pressor_doses", "patient_attributes", "scaled_state_readings",
                      "fluid_interval_rates", "pressor_interval_durations",
                      "hourly_fluid_actions", "hourly_pressor_actions")

    def register_views(self, names=STORED_OUTPUTS) -> list[str]:
        """Register stored outputs as session temporary views named after them, for SQL."""
        attr = {"sepsis_cohort": "cohort"}
        for name in names:
            getattr(self, attr.get(name, name)).createOrReplaceTempView(name)
        return list(names)

    def build_all(self) -> DataFrame:
        """Store every output of the preparation and return (output, rows) per table.

        A second run, or a rerun after a stop at any point, leaves the same tables. Counts are read from the stored tables.
        """
        attr = {"sepsis_cohort": "cohort"}
        counts = [(name, getattr(self, attr.get(name, name)).count())
                  for name in self.STORED_OUTPUTS]
        return self.spark.createDataFrame(counts, "output string, rows bigint")
