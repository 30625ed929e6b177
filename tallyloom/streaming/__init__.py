"""Incremental versions of the batch jobs.

Each job processes the rows that arrived since its last run with the same ``store_dir``, then stops and returns the
stored result. Set ``every`` to a trigger interval, such as "1 minute", to keep the job running until it is stopped.

No job uses a watermark, so late data is never dropped and the result matches a batch run over all rows.
"""
