"""Expression builders that use only built-in Spark functions.

Modules that build large expressions (``parsing``, ``actions``, ``naming``) take and return Spark
SQL strings for ``selectExpr`` or ``expr``. A string reaches the JVM in one call, whereas building
the equivalent ``Column`` tree needs thousands of calls and takes seconds. The other modules take
column names or ``Column`` objects.
"""
