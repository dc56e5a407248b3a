"""Row-level expressions.

Most helpers return Spark SQL strings. Operators repeat them for every feature, and parsing one
string is much cheaper than building a tree of Column objects, each of which needs several JVM calls.
"""
