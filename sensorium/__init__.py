"""sensorium: a Spark-native sensor telemetry engine.

Sensor feeds reach a topic as Python 2 literal payloads. This package repairs and
parses them, flattens each sensor record to a 22-column string row, keeps those
rows without duplicates in a shared hot table partitioned by ingest hour, archives
sealed hours as JSON Lines, and derives typed readings and analytics from the same
messages. Every job is a DataFrame plan; the same transforms run on batch and
streaming input.
"""

from sensorium.session import build_session, configure, scratch_path

__all__ = ["build_session", "configure", "scratch_path"]
