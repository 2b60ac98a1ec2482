"""Every ready-made job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rivulet.plans import (application, arrivals, consumers, health, joins, payments, records, recovery, requests, streams, traffic,
                           wire)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # record log
    "redelivery_dedup": records.redelivery_dedup,
    "mark_processed": records.mark_processed,
    "map_values": records.map_values,
    "audit_lines": records.audit_lines,
    "tag_with_source": records.tag_with_source,
    "merge_envelope_template": records.merge_envelope_template,
    "merge_all_topics": records.merge_all_topics,
    "multi_topic_read": records.multi_topic_read,
    "bounded_topic_read": records.bounded_topic_read,
    "offset_range_read": records.offset_range_read,
    "records_since_time": records.records_since_time,
    "joinable_filter": records.joinable_filter,
    "delivery_report": records.delivery_report,
    "merge_key_overlap": records.merge_key_overlap,
    "listener_dead_letters": records.listener_dead_letters,
    "late_records_report": records.late_records_report,
    "partition_layout_check": records.partition_layout_check,
    "key_partitioned_output": records.key_partitioned_output,
    # windowed join
    "window_join": joins.window_join,
    "window_join_hour": joins.window_join_hour,
    "window_join_template": joins.window_join_template,
    "unmatched_records": joins.unmatched_records,
    "join_fanout_by_key": joins.join_fanout_by_key,
    "join_gap_histogram": joins.join_gap_histogram,
    # health
    "hot_key_report": health.hot_key_report,
    "dead_letter_summary": health.dead_letter_summary,
    "stalled_consumers": health.stalled_consumers,
    # bytes
    "decode_wire_records": wire.decode_wire_records,
    "encode_records": wire.encode_records,
    "wire_roundtrip": wire.wire_roundtrip,
    # consumers
    "consumer_lag_report": consumers.consumer_lag_report,
    "records_after_commit": consumers.records_after_commit,
    "commit_rewinds": consumers.commit_rewinds,
    # requests and publishing
    "request_dead_letters": requests.request_dead_letters,
    "publish_job": requests.publish_job,
    "publish_and_subscribe": requests.publish_and_subscribe,
    # streams
    "transform_job": streams.transform_job,
    "replay_from_start": streams.replay_from_start,
    "transform_wire_job": streams.transform_wire_job,
    "tagged_merge_job": streams.tagged_merge_job,
    "window_join_job": streams.window_join_job,
    "window_join_wall_clock": streams.window_join_wall_clock,
    "all_streams_job": streams.all_streams_job,
    "stream_progress_report": streams.stream_progress_report,
    "tap_metrics": streams.tap_metrics,
    "tap_distinct_keys_approx": streams.tap_distinct_keys_approx,
    "stream_merge_by_key": streams.stream_merge_by_key,
    "request_ingest_job": streams.request_ingest_job,
    "output_listener_job": streams.output_listener_job,
    "merge_listener_job": streams.merge_listener_job,
    "join_result_listener_job": streams.join_result_listener_job,
    "traffic_monitor_job": traffic.traffic_monitor_job,
    "order_payment_job": payments.order_payment_job,
    "join_tap_report": payments.join_tap_report,
    "join_lateness_plan": payments.join_lateness_plan,
    "republished_join_job": payments.republished_join_job,
    "join_state_report": payments.join_state_report,
    "join_emit_delay": arrivals.join_emit_delay,
    "request_to_output_job": application.request_to_output_job,
    # after a failure
    "dead_letter_replay": recovery.dead_letter_replay,
    "join_outage_backfill": recovery.join_outage_backfill,
}
