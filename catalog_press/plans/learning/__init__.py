"""Learn subject areas and synonyms from the names and descriptions in the catalog."""
