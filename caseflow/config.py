"""Column roles and thresholds shared by all jobs.

A frozen dataclass, so a job can be re-run with other columns or thresholds
(for example a different corrupt-state marker or split ratio) without code
changes.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CaseflowConfig:
    # Column roles of the audit log.
    case_col: str = "number"
    order_col: str = "sys_mod_count"
    state_col: str = "incident_state"
    group_col: str = "assignment_group"
    resolver_col: str = "assigned_to"
    caller_col: str = "caller_id"
    event_time_col: str = "sys_updated_at"
    opened_col: str = "opened_at"
    resolved_col: str = "resolved_at"
    closed_col: str = "closed_at"
    label_col: str = "made_sla"
    load_time_col: str = "loaded_at"

    # The four day-first text time columns of the raw log.
    time_cols: tuple[str, ...] = ("opened_at", "sys_updated_at", "resolved_at", "closed_at")
    # Intake attributes, in model order.
    category_cols: tuple[str, ...] = (
        "category", "subcategory", "contact_type", "location", "impact", "urgency", "priority",
    )
    # Sparse links of which only presence matters.
    sparse_cols: tuple[str, ...] = ("cmdb_ci", "problem_id", "rfc", "vendor", "caused_by")

    # Cleaning.
    missing_tokens: tuple[str, ...] = ("?",)
    corrupt_states: tuple[str, ...] = ("-100",)
    unknown: str = "Unknown"

    # Process mining: states that count as waiting, and the active state.
    waiting_states: tuple[str, ...] = (
        "Awaiting User Info", "Awaiting Vendor", "Awaiting Problem", "Awaiting Evidence",
    )
    active_state: str = "Active"
    # A ticket in any other state than these is stalled after so many hours without an update.
    finished_states: tuple[str, ...] = ("Resolved", "Closed")
    stalled_hours: float = 24.0
    # Traces of a ticket with more rows than this are ordered in time slices,
    # so that one huge ticket never lands in a single task.
    max_rows_per_trace_slice: int = 200_000

    # Tables with one row per ticket are saved in hash buckets of the ticket id: one for
    # so many bytes of the log, rounded up to a power of two, and at least so many.
    bytes_per_bucket: int = 1 << 30
    least_buckets: int = 8

    # Rules.
    rule_min_count: int = 50
    rule_min_confidence: float = 0.60
    rule_min_lift: float = 1.25
    rule_min_support: float = 0.01
    rule_top_categories: int = 8

    # Models.
    train_ratio: float = 0.8
    seed: int = 42
    routing_top_groups: int = 12
    breach_rounds: int = 150
    breach_step_size: float = 0.08
    breach_min_rows_per_leaf: int = 25
    routing_rounds: int = 100
    routing_step_size: float = 0.1
    routing_min_rows_per_leaf: int = 20
    breach_tree_depth: int = 3
    routing_tree_depth: int = 5
    running_risk_rounds: int = 60
    # Models learn from a seeded sample of at most about this many training tickets.
    max_training_rows: int = 200_000
    # Each pass of the boosting over them takes one task for so many rows, up to the
    # cores of the cluster, and at least so many tasks.
    rows_per_training_task: int = 25_000
    training_partitions: int = 2

    # Outliers and segments.
    contamination: float = 0.03
    forest_trees: int = 100
    forest_sample: int = 256
    clusters: int = 3
    cluster_restarts: int = 10
    # Tickets from which the first cluster centers are chosen.
    cluster_sample: int = 4096

    # Decisions.
    high_risk: float = 0.70
    medium_risk: float = 0.40

    # Intake defaults used by the scoring service.
    intake_defaults: dict = field(default_factory=lambda: {
        "category": "Category 19",
        "subcategory": "Subcategory 215",
        "priority": "1 - Critical",
        "impact": "1 - High",
        "urgency": "1 - High",
        "contact_type": "Phone",
        "location": "Location 143",
        "has_cmdb_ci": 1,
        "has_problem_id": 1,
        "has_rfc": 0,
        "has_vendor": 0,
        "has_caused_by": 0,
        "open_hour": 14,
        "open_dayofweek": 2,
    })

    # What the scorer assumes for tickets of which only the text fields are known.
    scorer_defaults: dict = field(default_factory=lambda: {
        "has_cmdb_ci": 0, "has_problem_id": 0, "has_rfc": 0, "has_vendor": 0, "has_caused_by": 0, "open_hour": 9, "open_dayofweek": 1,
    })

    @property
    def flag_cols(self) -> tuple[str, ...]:
        return tuple(f"has_{c}" for c in self.sparse_cols)


DEFAULT_CONFIG = CaseflowConfig()
