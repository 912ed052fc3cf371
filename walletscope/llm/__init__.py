"""Text-corpus operators: archives, fingerprints, filters, classifiers, de-duplication, tokens."""
