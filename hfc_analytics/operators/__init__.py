"""DataFrame transformations that neither read source tables nor write job output.

Most are lazy. Those that rank, iterate or reuse an intermediate result eagerly materialize that result to the shared
directory.
"""
