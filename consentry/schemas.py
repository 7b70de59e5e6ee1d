"""Declared schemas and integrity rules of the registry tables.

Each table is read with an explicit ``StructType`` (no inference).  The rule
tables below are the registry's declared constraints, stated as data so the
quality jobs can evaluate all of them in one projection per table.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

_L, _I, _S, _T = LongType(), IntegerType(), StringType(), TimestampNTZType()
RISK = DecimalType(3, 2)
MONEY = DecimalType(10, 2)


def _schema(*cols) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, StructType] = {
    "citizens": _schema(
        ("citizen_id", _L), ("national_id", _S), ("first_name", _S), ("last_name", _S),
        ("date_of_birth", _T), ("email", _S), ("phone_number", _S), ("address", _S),
        ("registration_date", _T), ("status", _S), ("created_by", _S), ("created_date", _T),
        ("modified_by", _S), ("modified_date", _T)),
    "digital_ids": _schema(
        ("digital_id", _L), ("citizen_id", _L), ("id_number", _S), ("biometric_hash", _S),
        ("issue_date", _T), ("expiry_date", _T), ("id_type", _S), ("security_level", _I),
        ("is_active", _S), ("encryption_key", _S), ("created_date", _T)),
    "data_categories": _schema(
        ("category_id", _L), ("category_name", _S), ("description", _S),
        ("sensitivity_level", _I), ("requires_consent", _S), ("created_date", _T)),
    "authorized_entities": _schema(
        ("entity_id", _L), ("entity_name", _S), ("entity_type", _S), ("license_number", _S),
        ("contact_person", _S), ("contact_email", _S), ("contact_phone", _S),
        ("authorization_level", _I), ("approved_date", _T), ("expiry_date", _T),
        ("status", _S), ("created_date", _T)),
    "consent_records": _schema(
        ("consent_id", _L), ("citizen_id", _L), ("data_category_id", _L), ("entity_type", _S),
        ("consent_status", _S), ("granted_date", _T), ("expiry_date", _T),
        ("revoked_date", _T), ("consent_level", _S), ("created_date", _T)),
    "access_requests": _schema(
        ("request_id", _L), ("entity_id", _L), ("digital_id", _L), ("request_date", _T),
        ("purpose", _S), ("data_category", _S), ("request_status", _S), ("approved_by", _S),
        ("approval_date", _T), ("access_start_time", _T), ("access_end_time", _T),
        ("ip_address", _S), ("user_agent", _S), ("risk_score", RISK), ("created_by", _S)),
    "access_logs": _schema(
        ("log_id", _L), ("request_id", _L), ("action_type", _S), ("action_timestamp", _T),
        ("action_by", _S), ("action_result", _S), ("denial_reason", _S),
        ("data_accessed", _S), ("session_id", _S), ("ip_address", _S), ("created_date", _T)),
    "alerts": _schema(
        ("alert_id", _L), ("citizen_id", _L), ("request_id", _L), ("alert_type", _S),
        ("severity", _S), ("alert_message", _S), ("alert_date", _T), ("status", _S),
        ("reviewed_by", _S), ("reviewed_date", _T), ("resolution_notes", _S)),
    "holidays": _schema(
        ("holiday_id", _L), ("holiday_name", _S), ("holiday_date", _T), ("holiday_type", _S),
        ("is_recurring", _S), ("created_date", _T)),
    "violations": _schema(
        ("violation_id", _L), ("request_id", _L), ("entity_id", _L), ("violation_type", _S),
        ("violation_date", _T), ("description", _S), ("penalty_amount", MONEY),
        ("reported_to_authority", _S), ("status", _S), ("created_date", _T)),
    "citizen_commands": _schema(
        ("command_seq", _L), ("command_ts", _T), ("actor", _S), ("command_type", _S),
        ("citizen_id", _L), ("national_id", _S), ("first_name", _S), ("last_name", _S),
        ("date_of_birth", _T), ("email", _S), ("phone_number", _S), ("address", _S),
        ("id_type", _S), ("encryption_key", _S), ("new_status", _S), ("reason", _S),
        ("category_name", _S), ("consent_level", _S), ("entity_type", _S),
        ("expiry_months", _I)),
    "request_commands": _schema(
        ("command_seq", _L), ("command_ts", _T), ("actor", _S), ("command_type", _S),
        ("entity_id", _L), ("digital_id", _L), ("purpose", _S), ("data_category", _S),
        ("ip_address", _S), ("user_agent", _S), ("request_id", _L), ("decision", _S),
        ("notes", _S), ("violation_type", _S), ("description", _S), ("penalty_amount", MONEY)),
}

# The ten stored registry tables, in load order (parents first).
REGISTRY_TABLES = ["citizens", "digital_ids", "data_categories", "authorized_entities",
                   "consent_records", "access_requests", "access_logs", "alerts",
                   "holidays", "violations"]

# Columns declared NOT NULL (primary keys included).
NOT_NULL = {
    "citizens": ["citizen_id", "national_id", "first_name", "last_name", "date_of_birth",
                 "email", "phone_number"],
    "digital_ids": ["digital_id", "citizen_id", "id_number", "biometric_hash", "issue_date",
                    "expiry_date", "id_type", "encryption_key"],
    "data_categories": ["category_id", "category_name", "sensitivity_level"],
    "authorized_entities": ["entity_id", "entity_name", "entity_type", "license_number",
                            "contact_person", "contact_email", "contact_phone"],
    "consent_records": ["consent_id", "citizen_id", "data_category_id"],
    "access_requests": ["request_id", "entity_id", "digital_id", "request_date", "purpose",
                        "data_category"],
    "access_logs": ["log_id", "action_type", "action_timestamp", "action_by", "action_result"],
    "alerts": ["alert_id", "alert_type", "alert_message"],
    "holidays": ["holiday_id", "holiday_name", "holiday_date"],
    "violations": ["violation_id", "violation_type", "description"],
}

# Declared maximum lengths of text columns, in characters.
MAX_LENGTH = {
    "citizens": {"national_id": 16, "first_name": 50, "last_name": 50, "email": 100,
                 "phone_number": 15, "address": 200, "status": 20, "created_by": 50,
                 "modified_by": 50},
    "digital_ids": {"id_number": 20, "biometric_hash": 256, "id_type": 30, "is_active": 1,
                    "encryption_key": 128},
    "data_categories": {"category_name": 50, "description": 200, "requires_consent": 1},
    "authorized_entities": {"entity_name": 100, "entity_type": 30, "license_number": 50,
                            "contact_person": 100, "contact_email": 100, "contact_phone": 15,
                            "status": 20},
    "consent_records": {"entity_type": 30, "consent_status": 20, "consent_level": 20},
    "access_requests": {"purpose": 500, "data_category": 50, "request_status": 20,
                        "approved_by": 50, "ip_address": 45, "user_agent": 200,
                        "created_by": 50},
    "access_logs": {"action_type": 20, "action_by": 50, "action_result": 20,
                    "denial_reason": 200, "session_id": 50, "ip_address": 45},
    "alerts": {"alert_type": 30, "severity": 10, "alert_message": 500, "status": 20,
               "reviewed_by": 50, "resolution_notes": 500},
    "holidays": {"holiday_name": 100, "holiday_type": 20, "is_recurring": 1},
    "violations": {"violation_type": 50, "description": 500, "reported_to_authority": 1,
                   "status": 20},
}

# Declared code lists (CHECK ... IN); comparison is exact.
DOMAINS = {
    "citizens": {"status": ["ACTIVE", "SUSPENDED", "INACTIVE"]},
    "digital_ids": {"id_type": ["NATIONAL", "PASSPORT", "REFUGEE"], "is_active": ["Y", "N"]},
    "data_categories": {"requires_consent": ["Y", "N"]},
    "authorized_entities": {
        "entity_type": ["GOVERNMENT", "BANK", "HOSPITAL", "INSURANCE", "TELECOM", "OTHER"],
        "status": ["ACTIVE", "SUSPENDED", "REVOKED"]},
    "consent_records": {"consent_status": ["GRANTED", "REVOKED", "EXPIRED"],
                        "consent_level": ["FULL", "PARTIAL", "RESTRICTED"]},
    "access_requests": {"request_status": ["PENDING", "APPROVED", "DENIED", "EXPIRED"]},
    "access_logs": {"action_type": ["VIEW", "DOWNLOAD", "MODIFY", "DELETE", "ATTEMPT"],
                    "action_result": ["SUCCESS", "DENIED", "ERROR"]},
    "alerts": {"alert_type": ["SUSPICIOUS_ACCESS", "UNAUTHORIZED_ATTEMPT",
                              "CONSENT_VIOLATION", "DATA_BREACH", "UNUSUAL_PATTERN"],
               "severity": ["LOW", "MEDIUM", "HIGH", "CRITICAL"],
               "status": ["NEW", "REVIEWED", "RESOLVED", "FALSE_POSITIVE"]},
    "holidays": {"holiday_type": ["PUBLIC", "RELIGIOUS", "NATIONAL"],
                 "is_recurring": ["Y", "N"]},
    "violations": {"violation_type": ["UNAUTHORIZED_ACCESS", "CONSENT_BREACH",
                                      "TIME_VIOLATION", "DATA_MISUSE", "EXCESSIVE_ACCESS"],
                   "reported_to_authority": ["Y", "N"],
                   "status": ["INVESTIGATING", "CONFIRMED", "DISMISSED"]},
}

# Declared inclusive numeric bounds (CHECK ... BETWEEN).
RANGES = {
    "digital_ids": {"security_level": (1, 5)},
    "data_categories": {"sensitivity_level": (1, 5)},
    "authorized_entities": {"authorization_level": (1, 3)},
    "access_requests": {"risk_score": (0, 1)},
}

# Citizen e-mail pattern; it must match the whole stored string.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"
PATTERNS = {"citizens": {"email": EMAIL_PATTERN}}

# Declared date orders: (later column, earlier column); the later must be strictly after.
ORDERS = {
    "digital_ids": [("expiry_date", "issue_date")],
    "authorized_entities": [("expiry_date", "approved_date")],
    "access_requests": [("access_end_time", "access_start_time")],
}

# Primary key (first column) plus declared unique keys.
UNIQUE_KEYS = {
    "citizens": ["citizen_id", "national_id", "email"],
    "digital_ids": ["digital_id", "id_number"],
    "data_categories": ["category_id", "category_name"],
    "authorized_entities": ["entity_id", "license_number"],
    "consent_records": ["consent_id"],
    "access_requests": ["request_id"],
    "access_logs": ["log_id"],
    "alerts": ["alert_id"],
    "holidays": ["holiday_id", "holiday_date"],
    "violations": ["violation_id"],
}

# Declared foreign keys: (child table, child column, parent table, parent key).
FOREIGN_KEYS = [
    ("digital_ids", "citizen_id", "citizens", "citizen_id"),
    ("consent_records", "citizen_id", "citizens", "citizen_id"),
    ("consent_records", "data_category_id", "data_categories", "category_id"),
    ("access_requests", "entity_id", "authorized_entities", "entity_id"),
    ("access_requests", "digital_id", "digital_ids", "digital_id"),
    ("access_logs", "request_id", "access_requests", "request_id"),
    ("alerts", "citizen_id", "citizens", "citizen_id"),
    ("alerts", "request_id", "access_requests", "request_id"),
    ("violations", "request_id", "access_requests", "request_id"),
    ("violations", "entity_id", "authorized_entities", "entity_id"),
]

# Declared defaults for columns a loader may find empty ("now" and "user" are
# filled from the job's clock and actor).
DEFAULTS = {
    "citizens": {"status": "ACTIVE", "registration_date": "now", "created_by": "user",
                 "created_date": "now"},
    "digital_ids": {"security_level": 3, "is_active": "Y", "created_date": "now"},
    "data_categories": {"requires_consent": "Y", "created_date": "now"},
    "authorized_entities": {"authorization_level": 1, "status": "ACTIVE",
                            "created_date": "now"},
    "consent_records": {"consent_status": "GRANTED", "granted_date": "now",
                        "consent_level": "PARTIAL", "created_date": "now"},
    "access_requests": {"request_date": "now", "request_status": "PENDING",
                        "created_by": "user"},
    "access_logs": {"action_timestamp": "now", "created_date": "now"},
    "alerts": {"severity": "MEDIUM", "alert_date": "now", "status": "NEW"},
    "holidays": {"holiday_type": "PUBLIC", "is_recurring": "N", "created_date": "now"},
    "violations": {"violation_date": "now", "reported_to_authority": "N",
                   "status": "INVESTIGATING", "created_date": "now"},
}

# First key handed out for each table when it is empty.
KEY_START = {"citizens": 1000, "digital_ids": 5000, "authorized_entities": 100,
             "access_requests": 10000, "access_logs": 100000}


def key_column(table: str) -> str:
    return SCHEMAS[table].fieldNames()[0]
