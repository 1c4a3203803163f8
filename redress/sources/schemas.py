"""Schema definitions and validation for the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()
VECTOR = ArrayType(FloatType())


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns retyped if present, or else appended."""
    return build_schema(**{field.name: field.dataType for field in schema} | columns)


COMPLAINTS = build_schema(
    complaint_id=LONG,
    date_received=DATE,
    date_resolved=DATE,
    time_resolved_in_days=LONG,
    complaint=STRING,
    complaint_hindi=STRING,
    product=STRING,
    department=STRING,
    sub_product=STRING,
    issue=STRING,
    sub_issue=STRING,
    company=STRING,
    state=STRING,
    zipcode=STRING,
    company_response_consumer=STRING,
    consumer_consent_provided=STRING,
    submitted_via=STRING,
    date_sent_to_company=STRING,
    timely_response=STRING,
    consumer_disputed=STRING,
    tags=STRING,
    company_response_public=STRING,
)

VALIDATED_COMPLAINTS = extend_schema(COMPLAINTS, date_sent_to_company=DATE)

LABELED_COMPLAINTS = build_schema(
    entity_id=LONG,
    feature_timestamp=TIMESTAMP,
    complaint_english=STRING,
    complaint_hindi=STRING,
    product=STRING,
    department=STRING,
)

INTAKE_REQUESTS = build_schema(
    request_id=LONG, received_at=TIMESTAMP, body=STRING, embedding=VECTOR
)

REFERENCE_EMBEDDINGS = build_schema(ref_id=LONG, lang=STRING, embedding=VECTOR)

HOLDOUT_SCORES = build_schema(
    score_id=LONG,
    target=STRING,
    model_name=STRING,
    entity_id=LONG,
    lang=STRING,
    true_label=INT,
    logits=VECTOR,
)

SERVICE_LOGS = build_schema(
    log_id=LONG,
    ts=TIMESTAMP,
    severity=STRING,
    event_type=STRING,
    message=STRING,
    lang=STRING,
    event_count=LONG,
)

PREDICTION_LOG = build_schema(
    entity_id=LONG,
    abuse_free_complaint=STRING,
    abuse_free_complaint_hindi=STRING,
    product=STRING,
    department=STRING,
)

DRIFT_LOG = extend_schema(PREDICTION_LOG, max_cosine_similarity=DOUBLE, ts=TIMESTAMP)

AGENTS = build_schema(
    agent_id=LONG,
    agent_name=STRING,
    spoken_language=STRING,
    department=STRING,
    product=STRING,
    availability=BOOLEAN,
)

LEXICON = build_schema(term=STRING, lang=STRING, kind=STRING)

LABEL_CATALOG = build_schema(
    label=STRING, target=STRING, label_index=INT, synonyms=ArrayType(STRING)
)

PII_RULES = build_schema(rule_id=LONG, profile=STRING, tag=STRING, regex=STRING)

DOCUMENTS = build_schema(doc_id=LONG, text=STRING, lang=STRING)

TABLES = {
    "agents": AGENTS,
    "complaints": COMPLAINTS,
    "documents": DOCUMENTS,
    "drift_log": DRIFT_LOG,
    "holdout_scores": HOLDOUT_SCORES,
    "intake_requests": INTAKE_REQUESTS,
    "label_catalog": LABEL_CATALOG,
    "labeled_complaints": LABELED_COMPLAINTS,
    "lexicon": LEXICON,
    "pii_rules": PII_RULES,
    "prediction_log": PREDICTION_LOG,
    "reference_embeddings": REFERENCE_EMBEDDINGS,
    "service_logs": SERVICE_LOGS,
}


class SchemaMismatchError(ValueError):
    """Raised when a table's columns or data types do not match the declared schema."""


def require_columns(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaMismatchError`` if any expected column is missing."""
    missing = [name for name in expected.names if name not in actual.names]
    if missing:
        raise SchemaMismatchError(f"{source} lacks the columns {', '.join(missing)}")


def require_schema(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaMismatchError`` unless column names and types match exactly, ignoring order."""
    require_columns(actual, expected, source)
    allowed = {field.simpleString() for field in expected}
    unexpected = [
        field.simpleString() for field in actual if field.simpleString() not in allowed
    ]
    if unexpected:
        raise SchemaMismatchError(
            f"{source} has undeclared or retyped columns {', '.join(unexpected)}"
        )
