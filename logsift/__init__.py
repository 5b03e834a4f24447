"""logsift: log template analytics as Spark DataFrame operators.

Subpackages:

- ``functions``: column expressions (masks, tokens, gateway fields, routes, similarity)
- ``sources``: readers and writers for log CSV, plain text, template files
- ``operators``: DataFrame operators (typing, mining, merging, matching, metrics)
- ``plans``: complete jobs and reports built from the operators
- ``streaming``: Structured Streaming versions of mining, matching and counting
"""

__version__ = "0.1.0"
