"""PII detection using weak supervision.

``detectors`` generates candidate spans, on which regex, gazetteer and context labeling functions vote.
``learning`` estimates each labeling function's reliability and trains the span classifier, and ``spans``
applies it. All text processing uses column expressions.
"""
