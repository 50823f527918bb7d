"""Identity resolution: link records from four source systems into one master patient per person."""
