"""Synchronizes a union catalog with the holdings of a library consortium, using Apache Spark.

A *bib* is a title's bibliographic record and an *item* is one copy of it. A *branch* owns items,
and its direct parent organization is the *tenant*, a member library. The union catalog, or
*receiver*, identifies titles by control number and receives each tenant's changes through an add
*feed* and a delete *feed*.
"""
