"""Text operator tests. All documents, pages, insults and chat turns are synthetic."""
