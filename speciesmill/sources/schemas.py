"""Explicit schemas for all tables and messages. Schema inference is never used."""

TABLE_SCHEMAS = {
    "bucket_objects": "object_key string, size_bytes bigint, modified_at timestamp, content binary",
    "model_files": (
        "model_uri string, model_name string, model_version bigint, image_size int, scaling string, "
        "layers array<struct<weights: array<array<float>>, bias: array<float>, activation: string>>, "
        "classes array<struct<name: string, description: string>>, onnx_graph binary"
    ),
    "uploads": (
        "upload_id bigint, received_at timestamp, client_id bigint, file_name string, content_type string, "
        "declared_bytes bigint, content binary"
    ),
    "prediction_log": (
        "prediction_id bigint, predicted_at timestamp, logged_at timestamp, client_id bigint, image_hash string, "
        "model_version bigint, http_status int, species_id int, confidence double, processing_time_ms double"
    ),
    "request_messages": "msg_offset bigint, msg_partition int, appended_at timestamp, payload string",
    "web_images": "image_url string, http_status int, elapsed_ms int, content binary",
    "status_events": "event_id bigint, request_id string, status string, event_at timestamp, worker string",
    "training_runs": (
        "run_id string, experiment string, environment_id bigint, sweep_id string, run_name string, status string, "
        "start_ms bigint, end_ms bigint, params array<struct<name: string, val: string>>"
    ),
    "run_metrics": "run_id string, metric string, step bigint, metric_value double, logged_ms bigint",
    "run_tags": "run_id string, tag_key string, tag_value string",
    "sample_outputs": (
        "output_id bigint, run_id string, phase string, epoch int, batch_no int, label int, logits array<float>"
    ),
    "registry_events": (
        "event_id bigint, event_at timestamp, model_name string, model_version bigint, event_type string, "
        "run_id string, stage string, archive_existing boolean, tag_key string, text_value string"
    ),
    "environments": "environment_id bigint, variables_json string, secret_json string",
}

# Fields are parsed as variants so that numbers and objects are not silently coerced to strings.
REQUEST_BODY_SCHEMA = "struct<request_id: variant, image_urls: variant>"
SECRET_EXPORT_SCHEMA = "struct<entries: array<string>>"
JSON_OBJECT_SCHEMA = "map<string, string>"

RESULT_MESSAGE_SCHEMA = (
    "msg_partition int, msg_offset bigint, request_id string, submitted_at timestamp, total_images int, "
    "successful int, failed int, "
    "results array<struct<image_url: string, species_id: int, species_name: string, confidence: double>>, "
    "fetch_ms bigint, processing_time_seconds double"
)
