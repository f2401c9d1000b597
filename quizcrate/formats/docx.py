"""Static parts of a ``.docx`` package (ECMA-376), which is a ZIP archive of XML files and images."""

from quizcrate.layout import BundleLayout, Framing

BODY_FILE = "word/document.xml"
RELATIONSHIPS_FILE = "word/_rels/document.xml.rels"
MEDIA_FOLDER = "word/media/"
# MIME subtype for each embedded image extension. Files of unknown format are embedded as "bin".
MEDIA_TYPES = {
    "png": "png",
    "jpeg": "jpeg",
    "gif": "gif",
    "svg": "svg+xml",
    "bin": "unknown",
}

_XML = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n'
_SCHEMA_BASE_URI = "http://schemas.openxmlformats.org"
_RELATIONSHIP_NAMESPACE = f"{_SCHEMA_BASE_URI}/officeDocument/2006/relationships"
_WORD_CONTENT_TYPE_PREFIX = (
    "application/vnd.openxmlformats-officedocument.wordprocessingml"
)
_NAMESPACES = {
    "w": f"{_SCHEMA_BASE_URI}/wordprocessingml/2006/main",
    "r": _RELATIONSHIP_NAMESPACE,
    "m": f"{_SCHEMA_BASE_URI}/officeDocument/2006/math",
    "wp": f"{_SCHEMA_BASE_URI}/drawingml/2006/wordprocessingDrawing",
    "a": f"{_SCHEMA_BASE_URI}/drawingml/2006/main",
    "pic": f"{_SCHEMA_BASE_URI}/drawingml/2006/picture",
}
_XMLNS = " ".join(f'xmlns:{prefix}="{uri}"' for prefix, uri in _NAMESPACES.items())
_RELATIONSHIPS_HEADER = (
    f'{_XML}<Relationships xmlns="{_SCHEMA_BASE_URI}/package/2006/relationships">'
)

_HEADING = '<w:keepNext/><w:spacing w:before="{space}"/><w:outlineLvl w:val="{level}"/>'
# Maps each paragraph style id to (name, paragraph properties, run properties).
_STYLES = {
    "Normal": ("Normal", '<w:spacing w:after="120"/>', ""),
    "Title": ("Title", '<w:spacing w:after="240"/>', '<w:b/><w:sz w:val="48"/>'),
    "Heading1": (
        "heading 1",
        _HEADING.format(space=480, level=0),
        '<w:b/><w:sz w:val="36"/>',
    ),
    "Heading2": (
        "heading 2",
        _HEADING.format(space=320, level=1),
        '<w:b/><w:sz w:val="28"/>',
    ),
    "Heading3": ("heading 3", _HEADING.format(space=160, level=2), "<w:b/>"),
    "Option": ("Option", '<w:ind w:left="480"/>', ""),
    "RightOption": ("Right Option", '<w:ind w:left="480"/>', "<w:b/>"),
    "Note": ("Note", "", '<w:i/><w:color w:val="595959"/>'),
}

# Template for an image's relationship entry; takes the relationship id and file name.
IMAGE_RELATIONSHIP = (
    f'<Relationship Id="%s" Type="{_RELATIONSHIP_NAMESPACE}/image" Target="media/%s"/>'
)

STATIC_FILES = {
    "_rels/.rels": (
        f'{_RELATIONSHIPS_HEADER}<Relationship Id="body" Type="{_RELATIONSHIP_NAMESPACE}/officeDocument" Target="{BODY_FILE}"/>'
        "</Relationships>"
    ),
    "word/styles.xml": (
        f"{_XML}<w:styles {_XMLNS}>"
        + "".join(
            f'<w:style w:type="paragraph" w:styleId="{style_id}"><w:name w:val="{name}"/>'
            f"<w:pPr>{paragraph_props}</w:pPr><w:rPr>{run_props}</w:rPr></w:style>"
            for style_id, (name, paragraph_props, run_props) in _STYLES.items()
        )
        + "</w:styles>"
    ),
    "[Content_Types].xml": (
        f'{_XML}<Types xmlns="{_SCHEMA_BASE_URI}/package/2006/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        + "".join(
            f'<Default Extension="{ext}" ContentType="image/{MEDIA_TYPES[ext]}"/>'
            for ext in MEDIA_TYPES
        )
        + f'<Override PartName="/{BODY_FILE}" ContentType="{_WORD_CONTENT_TYPE_PREFIX}.document.main+xml"/>'
        f'<Override PartName="/word/styles.xml" ContentType="{_WORD_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>'
    ),
}

DOCUMENT_LAYOUT = BundleLayout(
    folder=None,
    archive="documents/{}.docx",
    level=6,
    framings={
        BODY_FILE: Framing(
            f"{_XML}<w:document {_XMLNS}><w:body>".encode(),
            b"",
            b"</w:body></w:document>",
        ),
        RELATIONSHIPS_FILE: Framing(
            f'{_RELATIONSHIPS_HEADER}<Relationship Id="styles" Type="{_RELATIONSHIP_NAMESPACE}/styles" Target="styles.xml"/>'.encode(),
            b"",
            b"</Relationships>",
        ),
    },
)
