"""Parameters of the preparation jobs.

Every threshold is a field of :class:`Preset`; :data:`SEPSIS_PRESET` holds the values of the
sepsis-treatment study the jobs were designed for. Jobs receive a preset instead of reading
module constants, so a team can run the same plans with other windows or thresholds.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Preset:
    # Observation window around onset, in hours; both ends are included.
    hours_before: int = 24
    hours_after: int = 48
    # Cohort rules.
    min_stay_span_hours: int = 12          # stays whose hourly records span less are dropped
    max_gap_hours: int = 6                 # a larger silence inside the window drops the stay
    min_age: float = 18.0
    target_unit: str = "Medical Intensive Care Unit (MICU)"
    death_horizon_hours: int = 24          # death within this long after the window ends excludes
    # Feature selection and scaling.
    coverage_share: float = 0.2
    coverage_exempt: tuple[str, ...] = ("TemperatureC",)
    # Skewed laboratory items that are scaled as ln(x + log_offset) before min-max scaling.
    log_scaled: tuple[str, ...] = (
        "SpO2", "BUN", "Creatinine_serum", "Creatinine_wholeblood",
        "TotalBilirubin", "DirectBilirubin", "INR",
    )
    log_offset: float = 0.1
    # Temperature unit merge: Fahrenheit is completed from Celsius.
    fahrenheit: str = "TemperatureF"
    celsius: str = "TemperatureC"
    # The item whose merge triggers the unit conversion in the ordered panel build.
    unit_merge_trigger: str = "PH_A"
    # Action items: the two fluids; every other action item is a vasoactive drug.
    fluids: tuple[str, ...] = ("NaCl_0_9%", "Dextrose_5%")
    # Right-closed level edges: level 1 is <= e1, level 2 <= e2, ..., level 5 above e4.
    fluid_edges: tuple[float, ...] = (0.0, 12.5, 45.0, 132.5)          # mL per hour
    pressor_edges: tuple[float, ...] = (0.0, 0.08, 0.22, 0.45)        # mcg/kg/min
    # Documented median dose of each level.
    fluid_medians: tuple[float, ...] = (0.0, 7.5, 21.25, 80.0, 236.5)
    pressor_medians: tuple[float, ...] = (0.0, 0.04, 0.13, 0.27, 0.68)
    # Dictionary shape checked before any job runs.
    state_items: int = 48
    # Discrete states.
    nmf_rank: int = 1250
    nmf_tol: float = 1e-4
    low_rank: int = 10                     # patterns that summarise the panel's features
    low_rank_tol: float = 1e-3
    clusters: int = 1250
    kmeans_restarts: int = 5
    seed: int = 0
    # Trial-run sample size.
    sample_stays: int = 100
    # Ranking report.
    top_drugs: int = 5
    # Catalog search patterns used to pick the fluid items.
    search_patterns: tuple[str, ...] = ("Saline", "Dextrose", "NaCl")
    # Batches of the staged reading extract, by dictionary ordinal (inclusive ranges).
    reading_batches: tuple[tuple[int, int], ...] = ((1, 13), (14, 26), (27, 39), (40, 48))
    # Relative error of the approximate distinct counts.
    approx_rsd: float = 0.02
    extra: dict = field(default_factory=dict, compare=False, hash=False)


SEPSIS_PRESET = Preset()
