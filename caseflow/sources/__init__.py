"""Readers and writers for the audit log, intake requests, catalog and saved artifacts."""

from caseflow.sources.tables import (
    INCIDENT_LOG_SCHEMA,
    INTAKE_SCHEMA,
    CATALOG_SCHEMA,
    read_incident_log,
    read_intake_requests,
    read_log_export,
    READ_PLACE,
    read_catalog_document,
    read_service_catalog,
    read_table,
    read_traces,
    TRACE_SCHEMA,
    write_table,
    write_bucketed,
    read_bucketed,
    bytes_below,
    table_path,
    folder_state,
    path_exists,
    new_version,
    finish_version,
    latest_version,
)

__all__ = [
    "INCIDENT_LOG_SCHEMA",
    "INTAKE_SCHEMA",
    "CATALOG_SCHEMA",
    "read_incident_log",
    "read_intake_requests",
    "read_log_export",
    "READ_PLACE",
    "read_catalog_document",
    "read_service_catalog",
    "read_table",
    "read_traces",
    "TRACE_SCHEMA",
    "write_table",
    "write_bucketed",
    "read_bucketed",
    "bytes_below",
    "table_path",
    "folder_state",
    "path_exists",
    "new_version",
    "finish_version",
    "latest_version",
]
