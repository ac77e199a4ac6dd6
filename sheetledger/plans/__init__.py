"""Jobs that load workbooks into the store, archive them and export reports."""
