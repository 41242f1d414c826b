"""Path-based entry points that read the input, run operators and write the output.

Every public function here is also a ``python -m cinetally`` command. All follow these conventions:

* An input path is a file, directory or glob on any Hadoop-compatible file system or object store.
  It may contain raw text, or Parquet with either raw lines or typed rows.
* Malformed lines are quarantined in the Parquet table at ``rejects``, which defaults to a new table
  in the shared directory. With ``strict`` they also fail the job.
* An ``output`` or ``report`` path must not already exist, unless the job is resumable.
"""
