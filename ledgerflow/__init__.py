"""Bank reconciliation and month-end reporting as Spark DataFrame jobs.

The package reads bank statement deliveries (zipped or loose CSV files in
several dialects), the company register and the fee schedules, and builds
the month-end books from them: a typed statements table, validation errors,
the credit-to-register reconciliation, the commission audit, the monthly
base table and the two turnover reports.

Sub-packages:

* ``functions`` - column expressions: text-to-type parsing, CSV field
  splitting and the field validation rules.
* ``sources`` - readers for the input tables and ZIP archives, the record
  assembly of statement files, and the writers for outputs.
* ``operators`` - DataFrame-to-DataFrame steps: statements, register,
  validation, reconciliation, audit, reports and data-quality findings.
* ``plans`` - whole jobs: one function per published query, the month-end
  close, the strict validation gate and the idempotent statement load.
* ``streaming`` - Structured Streaming versions of the ingest and of the
  reconciliation and report refresh.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
