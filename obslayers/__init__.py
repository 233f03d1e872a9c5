"""Weather readings and forecasts as Spark jobs: landing, bronze, silver and gold
layers, dashboard queries, place search and forecast display rows.

``obslayers.jobs`` has one function per job over a folder of tables; the
``operators`` package has the DataFrame operators they are built from.
"""
