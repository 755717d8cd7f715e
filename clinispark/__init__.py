"""clinispark: hospital data standardisation as Spark DataFrame operators.

The library cleans raw patient, admission, laboratory and prescription
extracts, gates them on structural checks, assembles one nested openEHR
encounter document per admission, loads the documents into a document
store incrementally, reads them back into flat tables and reconciles the
store against its source.  Every step is a plain ``DataFrame -> DataFrame``
or ``Column -> Column`` function so that Catalyst can plan the whole job.
"""

__version__ = "0.1.0"
