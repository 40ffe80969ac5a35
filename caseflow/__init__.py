"""caseflow: process analytics for IT service-desk ticket audit logs on Apache Spark.

The library turns a raw ticket audit log into cleaned events, ordered traces,
per-ticket case and process features, state-transition graphs, breach rules,
outlier flags, workload segments, time-validated breach and routing models,
and an explained dispatcher queue.  Every job is a function from DataFrames
(or table paths) to DataFrames, so Catalyst plans the whole chain.
"""

from caseflow.config import CaseflowConfig, DEFAULT_CONFIG

__all__ = ["CaseflowConfig", "DEFAULT_CONFIG"]
