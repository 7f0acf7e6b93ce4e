"""Streaming jobs that incrementally update their results as their input logs grow.

Corrections can arrive arbitrarily late, so no watermark could safely finalize a key. The jobs therefore keep state in
upsert tables under `output_dir` rather than in the executors' state store. Each micro-batch merges its rows, then
recomputes and upserts only the affected groups. Merges are idempotent, so replaying a batch after an interruption has
no effect, and a job restarted with the same output directory resumes where it left off.

State is partitioned by week, or by key into `buckets` hash buckets. A batch reads and rewrites only the affected
partitions, so a late row reprocesses its own week rather than all later history. Don't change `buckets` for an existing
output directory.

By default, a job processes the available files and returns its result. With `every="1 minute"`, it keeps running and
triggers at that interval.
"""
