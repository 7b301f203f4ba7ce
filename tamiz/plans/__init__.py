"""Job definitions. Each takes a session and a data directory, composes library functions, and returns a DataFrame.

Jobs that write output also take `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Jobs that save models should share one `output_dir`, the artifact directory.
"""
