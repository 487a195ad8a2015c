"""Feature engineering, statistics, models and model evaluation.

Vectors are plain `array<double>` columns, named `features` unless documented otherwise. Fixed-size models are
trained with MLlib. Where MLlib would hold state that grows with the data in a single process, such as a
vocabulary or a fitted curve, joins and aggregations are used instead.
"""
