"""Jobs that update stored tables with corrections, new taps and new timetables."""
