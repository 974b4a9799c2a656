"""Column expressions shared by the jobs. All of them run inside the JVM.

Large expressions are written as SQL strings, here and elsewhere. Building them with the Column API
would take thousands of Py4J round trips, which a streaming query would repeat on every trigger.
"""
